"""What a licence expression such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`` allows."""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)
UNKNOWN = "unknown"

# License families (identifier prefixes), grouped by category.
_FAMILIES_BY_CATEGORY = {
    "public-domain": ("cc0", "unlicense", "0bsd", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "restricted": ("cc-by-nc", "cc-by-nd", "busl", "sspl"),
    "unknown": (UNKNOWN,),
    "proprietary": ("all-rights-reserved",),
}
CATEGORY_BY_FAMILY = {
    family: category
    for category, families in _FAMILIES_BY_CATEGORY.items()
    for family in families
}

# Exceptions that let other code link to a copyleft work.
_LINKING_EXCEPTION_PATTERN = re.compile(
    "classpath|gcc|llvm|linking|syscall|bison|autoconf|font"
)

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)


class LicenseExpression(NamedTuple):
    """An expression's source text, license families and least restrictive available category."""

    source: str
    families: list[str]
    terms: str


class _Operand(NamedTuple):
    terms: str
    identifier: str | None = None


def parse_expression(text: str, start: int = 0) -> LicenseExpression:
    """Parse and evaluate the expression at ``start``, up to the end of the line or trailing text.

    Operators are case-insensitive; ``WITH`` has the highest precedence and ``OR`` the lowest.
    ``OR`` takes the less restrictive operand, ``AND`` the more restrictive, and a linking exception
    reduces copyleft to weak copyleft. Raises ``ValueError`` if the expression is malformed.
    """
    postfix, end = _to_postfix(text, start)
    stack: list[_Operand] = []
    families: list[str] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            families.append(_get_license_family(token))
            stack.append(_Operand(CATEGORY_BY_FAMILY[families[-1]], token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            families.pop()
            stack.append(_apply_exception(left, right))
        else:
            choose = min if token == "or" else max
            stack.append(
                _Operand(choose(left.terms, right.terms, key=LICENSE_CATEGORIES.index))
            )
    return LicenseExpression(text[start:end].strip(), families, stack.pop().terms)


def _to_postfix(text: str, pos: int) -> tuple[list[str], int]:
    """Return the postfix tokens and the expression's end offset (shunting-yard algorithm)."""
    output, operator_stack = [], []
    depth, expects_operand = 0, True
    while match := _TOKEN_PATTERN.match(text, pos):
        token = match[1].lower()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif not expects_operand and _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            break
        pos = match.end()
    if expects_operand or depth:
        raise ValueError("The licence expression is incomplete")
    return output + operator_stack[::-1], pos


def _apply_exception(license_: _Operand, exception: _Operand) -> _Operand:
    if not (license_.identifier and exception.identifier):
        raise ValueError("WITH joins one licence to one exception")
    weakens_copyleft = (
        license_.terms == "copyleft"
        and _LINKING_EXCEPTION_PATTERN.search(exception.identifier)
    )
    return _Operand("weak-copyleft" if weakens_copyleft else license_.terms)


def _get_license_family(identifier: str) -> str:
    name = identifier.removesuffix("+") + "-"
    matching_families = (
        family for family in CATEGORY_BY_FAMILY if name.startswith(family + "-")
    )
    return max(matching_families, key=len, default=UNKNOWN)
