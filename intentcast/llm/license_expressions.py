"""Parse SPDX expressions like `(MIT OR GPL-2.0+) AND Apache-2.0` and score their restrictiveness."""

from __future__ import annotations

import re

# Restriction scores, from 0 (unrestricted) to 1 (no reuse allowed).
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.1
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT, LIMITED_USE, RESERVED = 0.7, 0.9, 1.0

# Lowercase SPDX identifier prefixes by restriction score. The longest matching prefix applies.
_LICENSE_FAMILIES = {
    PUBLIC_DOMAIN: "0bsd cc0 mit-0 pddl public-domain unlicense wtfpl",
    PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ms-pl ncsa odc-by psf python x11 zlib",
    WEAK_COPYLEFT: "cddl epl lgpl mpl ms-rl ofl",
    COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    LIMITED_USE: "busl cc-by-nc cc-by-nd elastic polyform sspl",
    RESERVED: "proprietary reserved unlicensed",
}
_RESTRICTION_BY_FAMILY = {
    family: level
    for level, families in _LICENSE_FAMILIES.items()
    for family in families.split()
}
# Exceptions that let other work link to copyleft code without falling under its license.
_LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-note",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[-.:][a-z0-9]+)*\+?)")


def restriction(identifier: str) -> float:
    """Return the restriction score of a license, or `UNKNOWN` if its family is not listed."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:n_parts]) for n_parts in (3, 2, 1))
    return next(
        (
            _RESTRICTION_BY_FAMILY[prefix]
            for prefix in prefixes
            if prefix in _RESTRICTION_BY_FAMILY
        ),
        UNKNOWN,
    )


def parse(text: str, start: int = 0) -> list[str]:
    """Parse the expression at `start` in lowercase text into postfix tokens using shunting-yard.

    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end of the line or at
    the first unexpected token. Raises ValueError if the expression is incomplete at that point.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1], match.end()
        if expects_operand != (token != ")" and token not in _PRECEDENCE):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            if not depth:
                break
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[float, list[str]]:
    """Return the restriction score and license identifiers of a postfix expression.

    OR takes the less restrictive operand and AND the more restrictive one. WITH a linking
    exception downgrades copyleft to weak copyleft.
    """
    stack: list[tuple[float, list[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((restriction(token), [token]))
            continue
        (right, right_ids), (left, license_ids) = stack.pop(), stack.pop()
        if token == "with":
            exception_applies = left == COPYLEFT and right_ids[0].startswith(
                _LINKING_EXCEPTIONS
            )
            stack.append((WEAK_COPYLEFT if exception_applies else left, license_ids))
        else:
            license_ids += right_ids
            stack.append(
                (min(left, right) if token == "or" else max(left, right), license_ids)
            )
    return stack.pop()
