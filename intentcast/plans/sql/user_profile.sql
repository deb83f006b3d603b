-- Every user's age band, sex and level as 0/1 columns.
SELECT
    user_id,
    (band IS NOT DISTINCT FROM -1)::INT AS age_m1,
    (band IS NOT DISTINCT FROM 0)::INT AS age_0,
    (band IS NOT DISTINCT FROM 1)::INT AS age_1,
    (band IS NOT DISTINCT FROM 2)::INT AS age_2,
    (band IS NOT DISTINCT FROM 3)::INT AS age_3,
    (band IS NOT DISTINCT FROM 4)::INT AS age_4,
    (band IS NOT DISTINCT FROM 5)::INT AS age_5,
    (band IS NOT DISTINCT FROM 6)::INT AS age_6,
    (sex IS NOT DISTINCT FROM 0)::INT AS sex_0,
    (sex IS NOT DISTINCT FROM 1)::INT AS sex_1,
    (sex IS NOT DISTINCT FROM 2)::INT AS sex_2,
    (user_lv_cd IS NOT DISTINCT FROM 1)::INT AS user_lv_cd_1,
    (user_lv_cd IS NOT DISTINCT FROM 2)::INT AS user_lv_cd_2,
    (user_lv_cd IS NOT DISTINCT FROM 3)::INT AS user_lv_cd_3,
    (user_lv_cd IS NOT DISTINCT FROM 4)::INT AS user_lv_cd_4,
    (user_lv_cd IS NOT DISTINCT FROM 5)::INT AS user_lv_cd_5
FROM (
    SELECT
        *,
        coalesce(list_position(
            ['-1', '15岁以下', '16-25岁', '26-35岁', '36-45岁', '46-55岁', '56岁以上'], age
        ) - 1, -1) AS band
    FROM users
)
