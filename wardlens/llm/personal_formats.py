"""Detection patterns, validation and format-preserving permutations for each PII type.

Each format's permute function takes a value matching its pattern and returns the pseudonym, or
None if the value fails validation. Separators are preserved and do not affect the pseudonym.
"""

import re
import string
from collections.abc import Iterable, Iterator
from datetime import date

from wardlens.llm.feistel import Permutation

# IBAN length by country code.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}
# A character is always replaced with one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞŸẞ",
)
_ALPHABET_BY_CHARACTER = {
    character: alphabet for alphabet in _ALPHABETS for character in alphabet
}
_OCTETS_BY_WIDTH = (range(10), range(10, 100), range(100, 256))
# Valid area, group and serial numbers of a social security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_NUMBER_PATTERN = re.compile("[0-9]+")
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH_PATTERN = re.compile(f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})")


def _permute_email(value: str, permutation: Permutation) -> str | None:
    """Permute the local part of an email address, preserving the domain."""
    local_part, _, domain = value.partition("@")
    symbols = _extract_alphanumerics(local_part)
    if not symbols:
        return None
    return f"{_replace_alphanumerics(local_part, _permute_alphanumerics(symbols, permutation, domain.lower()))}@{domain}"


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    symbols = _extract_alphanumerics(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_alphanumerics(account, permutation, country)
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _permute_card_number(value: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the first digit and the Luhn remainder.

    A 16-digit number is accepted even if it fails the Luhn check: a mistyped number is still PII.
    """
    digits = _extract_alphanumerics(value)
    remainder = _luhn_remainder(digits)
    if remainder and len(digits) != 16:
        return None
    payload = digits[0] + _permute_alphanumerics(
        digits[1:-1], permutation, f"card {digits[0]} {remainder}"
    )
    return _replace_alphanumerics(
        value, f"{payload}{(remainder - _luhn_remainder(payload + '0')) % 10}"
    )


def _permute_phone_number(value: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving the country code.

    A number without a country code must be a valid North American number, unless its area code
    is in parentheses.
    """
    digits = _extract_alphanumerics(value)
    country, national = digits[:-10], digits[-10:]
    if value[0] == "+" and country != "1":
        return _replace_alphanumerics(
            value,
            digits[:3]
            + _permute_alphanumerics(digits[3:], permutation, f"+{digits[:3]}"),
        )
    alphabets = [string.digits] * 10
    for leading_idx in (0, 3):
        alphabets[leading_idx] = "01" if national[leading_idx] in "01" else "23456789"
    if "01" in alphabets and value[0] not in "+(":
        return None
    return _replace_alphanumerics(
        value, [*country, *permutation.symbols(national, alphabets, "phone")]
    )


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    parts = _extract_numbers(value)
    if any(part not in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return _replace_numbers(value, permutation.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ip_address(value: str, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    if max(octets) > 255:
        return None
    ranges = [_OCTETS_BY_WIDTH[len(str(octet)) - 1] for octet in octets]
    return _replace_numbers(value, permutation.symbols(octets, ranges, "ip"))


def _permute_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date within the years 1900 to 2099. An unpadded field may gain a digit.

    Unless the year leads, dates with slashes are parsed month-first and others day-first. A date
    that is valid only with day and month swapped maps to one whose day is also above 12, so the
    pseudonym is parsed in the same order.
    """
    if month_match := _MONTH_PATTERN.search(value):
        return _permute_month_name_date(value, month_match[0], permutation)
    fields = _extract_numbers(value)
    if value[:4].isdigit():
        order, swapped = ("year", "month", "day"), False
    else:
        month_first = "/" in value
        swapped = fields[0 if month_first else 1] > 12
        order = (
            ("month", "day", "year")
            if month_first != swapped
            else ("day", "month", "year")
        )
    for permuted in _iter_permuted_dates(permutation, **dict(zip(order, fields))):
        if permuted.day > 12 or not swapped:
            return _replace_numbers(
                value, [getattr(permuted, field) for field in order]
            )
    return None


def _permute_month_name_date(
    value: str, month: str, permutation: Permutation
) -> str | None:
    """Permute a date, keeping its English month name full or abbreviated. May counts as full."""
    names = _MONTHS if month in _MONTHS else _SHORT_MONTHS
    day, year = _extract_numbers(value)
    permuted = next(
        _iter_permuted_dates(permutation, year, names.index(month) + 1, day), None
    )
    if permuted is None:
        return None
    return _replace_numbers(
        value.replace(month, names[permuted.month - 1]), [permuted.day, permuted.year]
    )


def _iter_permuted_dates(
    permutation: Permutation, year: int, month: int, day: int
) -> Iterator[date]:
    """Apply the permutation to a date repeatedly, yielding each result.

    Yields nothing if the date is invalid or outside ``_DATE_ORDINALS``.
    """
    try:
        ordinal = date(year, month, day).toordinal()
    except ValueError:
        return
    while ordinal in _DATE_ORDINALS:
        (ordinal,) = permutation.symbols([ordinal], [_DATE_ORDINALS], "date")
        yield date.fromordinal(ordinal)


_EMAIL_LOCAL_CHAR = f"[{''.join(_ALPHABETS)}._%+-]"
_END_BOUNDARY = "(?![0-9A-Za-z])"
_IBAN_PATTERN = "|".join(
    rf"{c}\d\d(?: ?[0-9A-Z]){{{n - 4}}}" for c, n in _IBAN_LENGTHS.items()
)

# Regex and permute function per PII type. If two match at one position, the first takes precedence.
PII_FORMATS = {
    "email": (
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}{{1,64}}+@(?:[0-9A-Za-z-]+\.)+[A-Za-z]{{2,}}",
        _permute_email,
    ),
    "iban": (f"(?:{_IBAN_PATTERN}){_END_BOUNDARY}", _permute_iban),
    "card": (
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})" + _END_BOUNDARY,
        _permute_card_number,
    ),
    "ip_address": (
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)" + _END_BOUNDARY,
        _permute_ip_address,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}" + _END_BOUNDARY, _permute_ssn),
    "date": (
        r"\d{4}[/-]\d\d[/-]\d\d(?!\d)|(?:\d\d?[./-]\d\d?[./-]"
        rf"|\d\d?[ -]{_MONTH_PATTERN.pattern}[ -]|{_MONTH_PATTERN.pattern} \d\d?,? )\d{{4}}{_END_BOUNDARY}",
        _permute_date,
    ),
    "phone": (
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+[1-9](?:[ ()-]{0,2}\d){7,14}(?!\.\d))" + _END_BOUNDARY,
        _permute_phone_number,
    ),
}


def _extract_alphanumerics(value: str) -> str:
    return "".join(
        character for character in value if character in _ALPHABET_BY_CHARACTER
    )


def _permute_alphanumerics(symbols: str, permutation: Permutation, tweak: str) -> str:
    return "".join(
        permutation.symbols(
            symbols, [_ALPHABET_BY_CHARACTER[s] for s in symbols], tweak
        )
    )


def _replace_alphanumerics(value: str, symbols: Iterable[str]) -> str:
    """Replace the letters and digits in ``value`` with ``symbols``, in order."""
    replacements = iter(symbols)
    return "".join(
        next(replacements) if character in _ALPHABET_BY_CHARACTER else character
        for character in value
    )


def _extract_numbers(value: str) -> list[int]:
    return [int(field) for field in _NUMBER_PATTERN.findall(value)]


def _replace_numbers(value: str, numbers: Iterable[int]) -> str:
    """Replace the numbers in ``value`` in order, zero-padding each to the original width."""
    replacements = iter(numbers)
    return _NUMBER_PATTERN.sub(
        lambda match: str(next(replacements)).zfill(len(match[0])), value
    )


def _luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"
