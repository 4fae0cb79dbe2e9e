"""Format-preserving pseudonymization of PII, using only Spark SQL functions.

A value that passes validation for its PII kind is replaced by another valid value in the same
format, chosen by a keyed permutation. The mapping is one-to-one and consistent across documents,
and no lookup table is stored or shuffled.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_diff,
    element_at,
    flatten,
    floor,
    format_string,
    get,
    length,
    lit,
    pmod,
    position,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lapwing.functions.columns import alias_columns
from lapwing.llm.documents import bind, with_struct_fields
from lapwing.llm.feistel import FeistelCipher

# Dates are permuted within _DAY_RADIX**2 days from _BASE_DATE, a range that ends in 2099.
_BASE_DATE = date(1900, 1, 1)
_DAY_RADIX = 270

_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_ALPHABETS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    _ACCENTED,
    _ACCENTED.upper(),
]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in `text` with pseudonyms, for every kind in `PII_KINDS`.

    Adds `n_replaced` and `kinds`, the kind of each replaced value in order of appearance. Values
    that fail validation (such as a card number with a wrong check digit), all other characters and
    null texts are left unchanged. Rows are processed independently.
    """
    return _replace_pii(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize`, given the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True))


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding item of `replacements`."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda gap, value: array(gap, value.cast("string")),
    )
    return concat_ws("", flatten(segments))


def _extract_numbers(text: Column, pattern: str) -> Column:
    return _extract_matches(text, pattern).cast("array<int>")


def _permute_digits(cipher: FeistelCipher, digits: Column, tweak: str) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), size(digits)), tweak)


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index % 2 == 0, doubled).otherwise(digit)

    total = aggregate(
        transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
    )
    return pmod(-total, lit(10))


def _permute_card_number(cipher: FeistelCipher, value: Column) -> Column:
    def permute_if_valid(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        permuted = _permute_digits(cipher, payload, "card")
        new_digits = bind(
            permuted,
            lambda new_payload: array_append(
                new_payload, _luhn_check_digit(new_payload)
            ),
        )
        return when(
            _luhn_check_digit(payload) == element_at(digits, -1),
            _replace_matches(value, r"\d", new_digits),
        )

    return bind(_extract_numbers(value, r"\d"), permute_if_valid)


def _permute_phone_number(cipher: FeistelCipher, value: Column) -> Column:
    # Preserve the digit after a plus sign, which is the world numbering zone.
    digit_pattern = r"(?<!\+)\d"
    permuted = _permute_digits(cipher, _extract_numbers(value, digit_pattern), "phone")
    is_valid = regexp_count(value, lit(r"\d")).between(8, 15)
    return when(is_valid, _replace_matches(value, digit_pattern, permuted))


def _permute_ssn(cipher: FeistelCipher, value: Column) -> Column:
    # Area numbers range from 1 to 899, excluding 666; group and serial numbers start at 1.
    def to_rank(number: Column, index: Column) -> Column:
        return number - when((index == 0) & (number > 666), 2).otherwise(1)

    def format_ssn(new_ranks: Column) -> Column:
        area = new_ranks[0] + when(new_ranks[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, new_ranks[1] + 1, new_ranks[2] + 1)

    ranks = transform(_extract_numbers(value, r"\d+"), to_rank)
    permuted = cipher.permute(ranks, lit([898, 99, 9999]), "social security")
    return when(~value.rlike("^(000|666|9)|-00-|-0000"), bind(permuted, format_ssn))


def _permute_ip_address(cipher: FeistelCipher, value: Column) -> Column:
    def permute_if_valid(octets: Column) -> Column:
        # Preserve each octet's digit count: 0 to 9, 10 to 99, or 100 to 255.
        def lookup_by_width(choices: list[int]) -> Column:
            return transform(
                octets, lambda octet: element_at(lit(choices), length(octet))
            )

        lower_bounds = lookup_by_width([0, 10, 100])
        radices = lookup_by_width([10, 90, 156])
        ranks = zip_with(
            octets, lower_bounds, lambda octet, low: octet.cast("int") - low
        )
        in_range = zip_with(
            ranks, radices, lambda rank, radix: (rank >= 0) & (rank < radix)
        )
        new_octets = zip_with(
            cipher.permute(ranks, radices, "ip"),
            lower_bounds,
            lambda rank, low: rank + low,
        )
        return when(array_min(in_range), _replace_matches(value, r"\d+", new_octets))

    return bind(_extract_matches(value, r"\d+"), permute_if_valid)


def _permute_date(
    to_iso: str, from_iso: str, cipher: FeistelCipher, value: Column
) -> Column:
    """Permute a date. The templates convert to and from ISO so all formats share one mapping."""
    date_pattern = r"(\d+)\D(\d+)\D(\d+)"

    def permute_if_valid(day_offset: Column) -> Column:
        digits = array(floor(day_offset / _DAY_RADIX), day_offset % _DAY_RADIX)
        permuted = cipher.permute(digits, lit([_DAY_RADIX, _DAY_RADIX]), "date")
        new_date = date_add(
            lit(_BASE_DATE), bind(permuted, lambda pair: pair[0] * _DAY_RADIX + pair[1])
        )
        formatted = regexp_replace(new_date.cast("string"), date_pattern, from_iso)
        return when(day_offset.between(0, _DAY_RADIX**2 - 1), formatted)

    parsed = regexp_replace(value, date_pattern, to_iso).try_cast("date")
    return bind(date_diff(parsed, lit(_BASE_DATE)), permute_if_valid)


def _permute_characters(
    movable: str, letters: Sequence[str], cipher: FeistelCipher, value: Column
) -> Column:
    """Permute each character matching `movable` within its alphabet, if it belongs to one."""

    def find_alphabet(character: Column) -> Column:
        matching = F.filter(
            lit([string.digits, *letters]),
            lambda alphabet: alphabet.contains(character),
        )
        return coalesce(get(matching, 0), character)

    def permute_within_alphabets(alphabets: Column) -> Column:
        ranks = zip_with(
            characters, alphabets, lambda char, alphabet: position(char, alphabet) - 1
        )
        radices = transform(alphabets, lambda alphabet: length(alphabet))
        permuted = cipher.permute(ranks, radices, "characters")
        return zip_with(
            alphabets, permuted, lambda alphabet, rank: substring(alphabet, rank + 1, 1)
        )

    characters = _extract_matches(value, movable)
    return _replace_matches(
        value,
        movable,
        bind(transform(characters, find_alphabet), permute_within_alphabets),
    )


class PiiKind(NamedTuple):
    name: str
    pattern: str
    # Returns the pseudonym for a value matching the pattern, or null if it fails validation.
    pseudonym: Callable[[FeistelCipher, Column], Column]
    # Lookarounds checked at the start of a match. The default rejects the tail of a longer number.
    context: str = r"(?=[\d+(])(?<!\d[./-])"


# In priority order: the first matching kind is used.
PII_KINDS = [
    PiiKind(
        "email",
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        partial(_permute_characters, r"[\p{L}\p{N}](?=.*\.)", _ALPHABETS),
        context=r"(?<![._%+-])",
    ),
    PiiKind(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _permute_card_number,
    ),
    PiiKind("social_security", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiKind("date", r"\d{4}-\d\d-\d\d", partial(_permute_date, "$1-$2-$3", "$1-$2-$3")),
    PiiKind(
        "date", r"\d\d\.\d\d\.\d{4}", partial(_permute_date, "$3-$2-$1", "$3.$2.$1")
    ),
    PiiKind("date", r"\d\d/\d\d/\d{4}", partial(_permute_date, "$3-$1-$2", "$2/$3/$1")),
    PiiKind("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    PiiKind(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{1,12}(?:[ -]\d{2,8}){0,4}",
        _permute_phone_number,
    ),
    PiiKind(
        "secret",
        r"\p{XDigit}{32,128}",
        partial(_permute_characters, r"\p{XDigit}", ["abcdef", "ABCDEF"]),
        context=r"""(?=\p{XDigit}{32})(?<=(?i:key|token|secret|password)["']? ?[:=] ?["']?)""",
    ),
]


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    alternatives = "|".join(f"{kind.context}(?:{kind.pattern})" for kind in PII_KINDS)
    # Require word boundaries around a match, except that a timestamp's T may follow it directly.
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?:(?=T\d\d:)|(?![\p{{L}}\p{{N}}]|[./-]\d))"

    def build_replacement(value: Column) -> Column:
        def match_kind(kind: PiiKind) -> Column:
            replacement = struct(
                *alias_columns(kind=lit(kind.name), new=kind.pseudonym(cipher, value))
            )
            return when(value.rlike(f"^(?:{kind.pattern})$"), replacement)

        return struct(
            *alias_columns(old=value, found=coalesce(*map(match_kind, PII_KINDS)))
        )

    def apply_replacements(replacements: Column) -> Column:
        valid = F.filter(replacements["found"], lambda found: found["new"].isNotNull())
        new_values = transform(
            replacements, lambda x: coalesce(x["found"]["new"], x["old"])
        )
        new_text = when(
            size(valid) > 0, _replace_matches(text, pattern, new_values)
        ).otherwise(text)
        return struct(
            *alias_columns(text=new_text, n_replaced=size(valid), kinds=valid["kind"])
        )

    text = col("text")
    candidates = when(
        text.rlike("[0-9@:=]"), _extract_matches(text, pattern)
    ).otherwise(array())
    return with_struct_fields(
        docs, bind(transform(candidates, build_replacement), apply_replacements)
    )
