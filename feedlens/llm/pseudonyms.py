"""Replace personal identifiers in texts by keyed pseudonyms of the same format, in SQL expressions only.

A Feistel network permutes the digits (or letters, octets, day numbers) of each
identifier under a secret key.  Equal values always get equal pseudonyms, so
documents stay linked, and different values of a format never collide.  Card
numbers count only if they pass the Luhn check, so order numbers and timestamps
stay.  The result keeps the format: separators stay, card numbers still pass the
check, addresses stay valid and dates stay dates of the same century window.

Only texts that hold an identifier are rebuilt; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

ROUNDS = 10

# The formats, in order of precedence at one position.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "iso_date": r"(?<![\d-])(?:1[89]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "day_first_date": r"(?<![\d.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:1[89]|20)\d\d(?!\.?\d)",
    "month_first_date": r"(?<![\d/])(?:0[1-9]|1[0-2])/(?:0[1-9]|[12]\d|3[01])/(?:1[89]|20)\d\d(?![\d/])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)",
    "national_number": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY_PATTERN = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What a text with any of the formats has; one quick search spares most texts the full one.
ANY_HINT = r"@|[0-9][0-9A-Fa-f.() /-]{6}"
DATE_FORMATS = {"iso_date": "yyyy-MM-dd", "day_first_date": "dd.MM.yyyy", "month_first_date": "MM/dd/yyyy"}

# Country calling codes; those that are not listed have three digits.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Windows of whole days that each factor into two parts of similar size:
# first day, days, larger part.  1800-01-01, 1900-01-01 and 2000-01-01 start them.
DATE_WINDOWS = (("1800-01-01", 36524, 397), ("1900-01-01", 36524, 397), ("2000-01-01", 36525, 487))


def _named(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def feistel(values: Column, sizes: Column, key: str, tweak: str, rounds: int = ROUNDS) -> Column:
    """Permute an array of numbers under a key; item i stays in 0 .. sizes[i] - 1.

    Each round adds to one half numbers derived from the other half, modulo the
    size of each place, so it can be undone and the whole is a permutation.
    """
    def step(state: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        half = F.floor((F.size(state) + 1) / 2).cast("int")
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), turn.cast("string"), F.size(state).cast("string"),
                                    F.array_join(F.transform(other, lambda place: place["value"].cast("string")), ",")), 512)

        def add(digest: Column) -> Column:
            def moved(place: Column, i: Column) -> Column:
                added = F.conv(F.substring(digest, (i % 16) * 8 + 1, F.lit(8)), 16, 10).cast("long")
                value = F.when((i < half) == first, (place["value"] + added) % place["size"]).otherwise(place["value"])
                return F.struct(value.alias("value"), place["size"].alias("size"))
            return F.transform(state, moved)

        return _named(stream, add)

    places = F.zip_with(values, sizes, lambda value, size: F.struct(value.alias("value"), size.alias("size")))
    done = F.reduce(F.sequence(F.lit(0), F.lit(rounds - 1)), places, step)
    return F.transform(done, lambda place: place["value"])


def _digits(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda c: c.cast("long"))


def _interleaved(gaps: Column, between: Column) -> Column:
    """The text made of n + 1 gaps with n pieces between them."""
    return F.array_join(F.zip_with(gaps, between, lambda gap, piece: F.concat(gap, F.coalesce(piece, F.lit("")))), "")


def _same_places(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""
    return _interleaved(F.split(text, r"\d", -1), F.transform(digits, lambda d: d.cast("string")))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of the digits left of a check digit."""
    def add(total: Column, i: Column) -> Column:
        d = F.get(digits, F.size(digits) - 1 - i)
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when(i % 2 == 0, doubled).otherwise(d)
    return F.reduce(F.sequence(F.lit(0), F.size(digits) - 1), F.lit(0).cast("long"), add)


def permuted_card(text: Column, key: str) -> Column:
    """Card number: digits before the last are permuted and the last is made to fit.  Without a valid check digit it stays."""
    digits = _digits(F.regexp_replace(text, r"\D", ""))

    def rebuilt(all_digits: Column) -> Column:
        body = F.slice(all_digits, F.lit(1), F.size(all_digits) - 1)
        new = feistel(body, F.transform(body, lambda _: F.lit(10).cast("long")), key, "card")
        return _named(new, lambda digits: _same_places(text, F.concat(digits, F.array(F.pmod(-_luhn_sum(digits), F.lit(10).cast("long"))))))

    return F.when(F.call_function("luhn_check", F.regexp_replace(text, r"\D", "")), _named(digits, rebuilt)).otherwise(text)


def permuted_phone(text: Column, key: str) -> Column:
    """Phone number: all digits but those of the country code, alike however the number is spaced."""
    prefix = F.regexp_extract(text, COUNTRY_CODE, 0)
    rest = F.substring(text, F.length(prefix) + 1, F.length(text))
    digits = _digits(F.regexp_replace(rest, r"\D", ""))
    new = feistel(digits, F.transform(digits, lambda _: F.lit(10).cast("long")), key, "phone")
    return F.concat(prefix, _same_places(rest, new))


def permuted_national_number(text: Column, key: str) -> Column:
    """Three-part number: area 001-899 but 666, group 01-99, serial 0001-9999."""
    area, group, serial = (F.split(text, "-")[i].cast("long") for i in range(3))
    values = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    sizes = F.array(*[F.lit(n).cast("long") for n in (898, 99, 9999)])

    def written(v: Column) -> Column:
        new_area = v[0] + F.when(v[0] >= 665, 2).otherwise(1)
        return F.concat_ws("-", F.lpad(new_area.cast("string"), 3, "0"), F.lpad((v[1] + 1).cast("string"), 2, "0"),
                           F.lpad((v[2] + 1).cast("string"), 4, "0"))

    return _named(feistel(values, sizes, key, "national"), written)


def permuted_address(text: Column, key: str) -> Column:
    """IPv4 address: the four octets."""
    octets = F.transform(F.split(text, r"\."), lambda o: o.cast("long"))
    return F.array_join(feistel(octets, F.transform(octets, lambda _: F.lit(256).cast("long")), key, "address"), ".")


def permuted_characters(text: Column, key: str, tweak: str, letters: int) -> Column:
    """Digits stay digits and letters stay letters of their case, of the first ``letters`` of the alphabet."""
    chars = F.split(text, "")

    def base(c: Column) -> Column:
        return (F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
                .otherwise(F.ascii(c)))

    sizes = F.transform(chars, lambda c: F.when(c.between("0", "9"), 10).when(c.rlike("[A-Za-z]"), letters)
                        .otherwise(1).cast("long"))
    values = F.transform(chars, lambda c: (F.ascii(c) - base(c)).cast("long"))
    return F.array_join(F.zip_with(chars, feistel(values, sizes, key, tweak), lambda c, v: F.char(base(c) + v)), "")


def permuted_email(text: Column, key: str) -> Column:
    """Mail address: the part before the @; the domain stays."""
    return F.concat(permuted_characters(F.substring_index(text, "@", 1), key, "email", 26), F.lit("@"),
                    F.substring_index(text, "@", -1))


def permuted_date(text: Column, key: str, date_format: str) -> Column:
    """Date: another day of the same hundred years.  A day that does not exist stays as it is."""
    day = F.try_to_timestamp(text, F.lit(date_format)).cast("date")
    result = text
    for first, days, large in DATE_WINDOWS:
        start = F.lit(first).cast("date")
        offset = F.datediff(day, start).cast("long")
        values = F.array(F.floor(offset / large), offset % large)
        sizes = F.array(F.lit(days // large).cast("long"), F.lit(large).cast("long"))
        moved = F.reduce(F.zip_with(feistel(values, sizes, key, first), F.array(F.lit(large), F.lit(1)),
                                    lambda value, days_each: value * days_each),
                         F.lit(0).cast("long"), lambda total, part: total + part)
        result = F.when(offset.between(0, days - 1), F.date_format(F.date_add(start, moved.cast("int")), date_format)
                        ).otherwise(result)
    return result


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one identifier that ``ANY_PATTERN`` found."""
    def of(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    result = F.when(of("email"), permuted_email(found, key)).when(of("secret"), permuted_characters(found, key, "secret", 6))
    result = result.when(of("address"), permuted_address(found, key))
    for kind, date_format in DATE_FORMATS.items():
        result = result.when(of(kind), permuted_date(found, key, date_format))
    return (result.when(of("national_number"), permuted_national_number(found, key))
            .when(of("phone"), permuted_phone(found, key)).otherwise(permuted_card(found, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with every identifier in ``text`` replaced; all other columns stay.

    ``n_chars`` stays right because no replacement changes a text's length.
    NULL texts stay NULL.  Use a long random key and keep it secret: it links
    pseudonyms across runs, and whoever has it can undo them.
    """
    found = F.regexp_extract_all("text", F.lit(ANY_PATTERN), 0)
    gaps = F.split("text", ANY_PATTERN, -1)
    text = _interleaved(gaps, F.transform(found, lambda value: pseudonym(value, key)))
    return docs.withColumn("text", F.when(F.col("text").rlike(ANY_HINT), text).otherwise(F.col("text")))


def pseudonymise_documents(spark: SparkSession, tables_dir: str, key: str = "replace this key in production") -> DataFrame:
    """Every document with its identifiers replaced by pseudonyms."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "lang", "source", "n_chars")
