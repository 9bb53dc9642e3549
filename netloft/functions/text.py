"""Cleaning, converting and escaping text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bround,
    btrim,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    split,
    substr,
    substring,
    transform,
    translate,
    try_url_decode,
    try_validate_utf8,
    upper,
    url_encode,
    when,
)

from netloft.functions.evaluation import bind

REPLACEMENT_CHARACTER = "\ufffd"
SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))

# Words that stay lowercase in title case.
MINOR_WORDS = ("of", "for", "in", "at", "on", "as")

# The five predefined XML entities; the ampersand must be replaced first.
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}

MAX_FOLDER_LABEL_LENGTH = 200


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim(text: Column) -> Column:
    """Remove spaces and control characters, up to U+0020, from both ends."""
    # Trimming by a set of characters is slow, and most text has nothing to trim.
    is_padded = (text < "!") | (substring(text.cast("binary"), -1, 1) < lit(b"!"))
    return when(is_padded, btrim(text, lit(SPACE_AND_CONTROLS))).otherwise(text)


def lookup_form(text: Column) -> Column:
    """Trim and lowercase text to get the key used to store and look up list entries."""
    return lower(trim(text))


def is_blank(text: Column) -> Column:
    return text.isNull() | (trim(text) == "")


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first ``separator``, or null if it is not found."""
    return get(split(text, rf"\Q{separator}\E", 2), 1)


def to_int(text: Column, signs: str = "+-") -> Column:
    """Parse a 32-bit integer with an optional sign from ``signs`` and no whitespace. Return null if invalid."""
    return when(matches(text, f"[{signs}]?[0-9]+"), text.try_cast("int"))


def to_decimal(text: Column, scale: int) -> Column:
    """Parse an unsigned decimal, rounding half to even at ``scale`` places. Return null if malformed or too large.

    Digits after the rounding digit collapse to a single sticky 1 unless they are all 0, which avoids double
    rounding for fractions of any length.
    """
    truncated = regexp_replace(text, rf"(\.[0-9]{{{scale + 1}}})0*[1-9][0-9]*", r"$1\1")
    unrounded = truncated.try_cast(f"decimal(38, {scale + 2})")
    return when(is_unsigned_number(text), bround(unrounded, scale))


def is_unsigned_number(text: Column) -> Column:
    return matches(text, r"[0-9]+(\.[0-9]+)?")


def split_items(text: Column, separator: str = ",") -> Column:
    """Split a delimited string and drop blank items. The remaining items are not trimmed."""
    return F.filter(split(text, rf"\Q{separator}\E"), lambda item: trim(item) != "")


def title_case(text: Column) -> Column:
    """Capitalize each word except ``MINOR_WORDS`` and collapse spaces. Space-only text is returned unchanged."""

    def capitalize(word: Column) -> Column:
        capitalized = concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
        return when(word.isin(*MINOR_WORDS), word).otherwise(capitalized)

    words = array_remove(split(lower(text), " "), "")
    return when(F.trim(text) == "", text).otherwise(
        array_join(transform(words, capitalize), " ")
    )


def strip_punctuation(text: Column) -> Column:
    """Replace slashes and backslashes with spaces, and remove periods, backticks and quotes."""
    return translate(text, "/\\.`\"'", "  ")


def escape_xml(text: Column) -> Column:
    for character, entity in XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def pad_left(text: Column, width: int) -> Column:
    """Left-pad with spaces to ``width`` characters, without truncating longer text."""
    return lpad(text, greatest(F.length(text), lit(width)), " ")


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters, without truncating longer text."""
    return rpad(text, greatest(F.length(text), lit(width)), " ")


def to_hex(value: Column) -> Column:
    return lower(F.hex(value))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate text to at most ``max_bytes`` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    lengths = range(max_bytes, max(max_bytes - 4, -1), -1)
    return coalesce(
        *(decode_utf8_strict(substring(encoded, 1, length)) for length in lengths)
    )


def decode_utf8_strict(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def decode_utf8_lenient(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each run of invalid bytes and U+FFFD characters with a single U+FFFD."""
    return _collapse_replacements(make_valid_utf8(data.cast("string")))


def _collapse_replacements(text: Column) -> Column:
    return regexp_replace(text, f"{REPLACEMENT_CHARACTER}+", REPLACEMENT_CHARACTER)


def form_value(query_string: Column, name: str) -> Column:
    """Return a parameter's first value from ``a=1&b=2`` text, still URL-encoded, or an empty string if absent."""
    return coalesce(
        regexp_extract(query_string, rf"(?:\A|&)\Q{name}\E=([^&]*)", 1), lit("")
    )


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX``. A run of invalid bytes becomes one U+FFFD; a malformed escape yields an empty string."""
    # Split on U+FFFD characters already in the input so that they aren't collapsed as decoding errors.
    parts = split(text, f"(?i)%EF%BF%BD|{REPLACEMENT_CHARACTER}")
    decoded = transform(
        parts, lambda part: _collapse_replacements(try_url_decode(part))
    )
    return when(text.rlike("%(?![0-9A-Fa-f]{2})"), "").otherwise(
        array_join(decoded, REPLACEMENT_CHARACTER)
    )


def form_encode(text: Column) -> Column:
    """URL-encode text as a form value. Blank text yields an empty string."""
    return when(is_blank(text), "").otherwise(url_encode(text))


def folder_label(text: Column) -> Column:
    """Encode text as a safe folder name: ASCII, non-empty, not hidden, length-limited and free of glob characters.

    Unsafe bytes are escaped as ``~XX`` and empty text becomes ``~``. Names too long for a file system are truncated
    and suffixed with an MD5 hash; all other names can be decoded with ``from_folder_label``.
    """
    label = translate(url_encode(coalesce(text, lit(""))), "%", "~")
    for pattern, replacement in {
        r"\+": "~20",
        r"\*": "~2A",
        r"\A\.": "~2E",
        r"\A_": "~5F",
        r"\A\z": "~",
    }.items():
        label = regexp_replace(label, pattern, replacement)

    def truncate_with_hash(name: Column) -> Column:
        hashed_name = concat(substring(name, 1, MAX_FOLDER_LABEL_LENGTH), md5(name))
        return when(F.length(name) > MAX_FOLDER_LABEL_LENGTH, hashed_name).otherwise(
            name
        )

    is_safe = matches(
        text, f"[A-Za-z0-9][A-Za-z0-9._-]{{0,{MAX_FOLDER_LABEL_LENGTH - 1}}}"
    )
    return when(is_safe, text).otherwise(bind(label, truncate_with_hash))


def is_shortened_label(label: Column) -> Column:
    return F.length(label) > MAX_FOLDER_LABEL_LENGTH


def from_folder_label(label: Column) -> Column:
    """Decode a folder label. Return null if it was truncated, in which case the writer must store the original text."""
    decoded = when(label == "~", "").when(
        label.contains("~"), try_url_decode(translate(label, "~", "%"))
    )
    return when(~is_shortened_label(label), coalesce(decoded, label))
