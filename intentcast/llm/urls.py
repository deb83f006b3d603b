"""Column expressions for parsing URLs."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes, under which anyone can register a name.
PUBLIC_SUFFIXES = (
    *"ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.za co.in co.jp co.kr".split(),
    *"com.ar com.br com.cn com.mx com.tr com.tw blogspot.com github.io".split(),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), ASCII-lowercased, or ""."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))


def host_name(url: Column | str) -> Column:
    """Extract the hostname, stripping any user info, port and trailing dot."""
    return regexp_replace(substring_index(url_host(url), "@", -1), r"\.?(:\d*)?\z", "")


def domain_and_suffix(host: Column, suffixes: Collection[str]) -> tuple[Column, Column]:
    """Return a host's registered domain and suffix (the longest listed match, or its last label).

    An IP address is treated as its own domain, with an empty suffix.
    """
    domain = substring_index(host, ".", -2)
    suffix = substring_index(host, ".", -1)
    for n_labels in sorted({entry.count(".") + 1 for entry in suffixes}):
        tail = substring_index(host, ".", -n_labels)
        is_listed = tail.isin(
            [entry for entry in suffixes if entry.count(".") + 1 == n_labels]
        )
        domain = when(is_listed, substring_index(host, ".", -n_labels - 1)).otherwise(
            domain
        )
        suffix = when(is_listed, tail).otherwise(suffix)
    is_ip = host.rlike(r"^(\[|\d+\.\d+\.\d+\.\d+\z)")
    return when(is_ip, host).otherwise(domain), when(is_ip, "").otherwise(suffix)
