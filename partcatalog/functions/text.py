"""Column expressions for cleaning and normalizing catalog text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on executors.  They take and return ``Column``s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partcatalog import layout

# Every character Python's str.split() treats as whitespace: Java's \s, the
# Unicode separators (\p{Z}), vertical tab, the four information separators
# and NEL.  Spark's \s alone misses the no-break and Unicode spaces.
WHITESPACE_CLASS = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _collapsed(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), WHITESPACE_CLASS + "+", " "))


def _without_nan(collapsed: Column) -> Column:
    return F.when(F.lower(collapsed).isin("nan", "none"), F.lit("")).otherwise(collapsed)


def clean_text(c: Column | str) -> Column:
    """Null becomes ''; whitespace runs collapse to one space and the ends are
    trimmed; a whole value of 'nan' or 'none' in any case becomes ''."""
    return _without_nan(_collapsed(_col(c)))


def is_blank(c: Column | str) -> Column:
    """Whether ``clean_text`` leaves nothing.  A text is read no further than its
    first letter, as most are not blank."""
    text = F.coalesce(_col(c), F.lit(""))
    nan = rf"(?i)\A{WHITESPACE_CLASS}*(?:nan|none){WHITESPACE_CLASS}*\z"
    return ~text.rlike("[^" + WHITESPACE_CLASS[1:]) | text.rlike(nan)


def clean_cells(c: Column | str) -> Column:
    """``clean_text`` applied to every element of an array of cells, in two steps
    so that each cell is collapsed once."""
    return F.transform(F.transform(F.coalesce(_col(c), F.array().cast("array<string>")), _collapsed), _without_nan)


def normalize_part_number(c: Column | str, cleaned: bool = False) -> Column:
    """Cleaned, upper-cased and without spaces; punctuation and leading zeros
    stay.  ``cleaned`` skips the cleaning step for values already cleaned."""
    text = _col(c) if cleaned else clean_text(c)
    return F.replace(F.upper(text), F.lit(" "), F.lit(""))


def is_placeholder(c: Column | str, cleaned: bool = False) -> Column:
    """True when the normalized value is blank or a placeholder such as N/A or TBD."""
    return normalize_part_number(c, cleaned).isin(layout.PLACEHOLDER_VALUES)


def key_form(c: Column | str) -> Column:
    """The comparison form of a stored text: cleaned, then lower-cased."""
    return F.lower(clean_text(c))


def blank_to_null(c: Column | str) -> Column:
    """Null when the value is null or only whitespace, the value otherwise."""
    col = _col(c)
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(col)


def cut(c: Column | str, width: int) -> Column:
    """The first ``width`` characters (null stays null)."""
    return F.substring(_col(c), 1, width)


def storage_text(c: Column | str, width: int) -> Column:
    """A record value as a catalog stores it: blank becomes null, then cut to width."""
    return cut(blank_to_null(c), width)


def flag_is_true(c: Column | str) -> Column:
    """A stored flag: true for true, 1, yes or y in any case and padding, else false."""
    return F.coalesce(F.lower(F.trim(_col(c))).isin(layout.TRUE_FLAGS), F.lit(False))


def invalid_reason(part_number: Column | str, description: Column | str, cleaned: bool = False) -> Column:
    """The first failing rule of a record: blank part number, placeholder part
    number, blank description; '' when the record is a valid candidate."""
    pn = _col(part_number) if cleaned else clean_text(part_number)
    desc = _col(description) if cleaned else clean_text(description)
    return (
        F.when(pn == "", F.lit(layout.BLANK_PART_NUMBER))
        .when(is_placeholder(pn, cleaned=True), F.lit(layout.PLACEHOLDER_PART_NUMBER))
        .when(desc == "", F.lit(layout.BLANK_DESCRIPTION))
        .otherwise(F.lit(""))
    )


def search_text(row_columns: dict[str, Column], cleaned: bool = False) -> Column:
    """'Label: value' for every non-blank, non-placeholder search field, joined
    by ' | ' in layout order."""
    # The pieces are filtered as an array: as a plain concatenation, they join a
    # method that is too long for the JVM to compile.
    pieces = []
    for label, name in layout.SEARCH_FIELDS:
        value = row_columns[name] if cleaned else clean_text(row_columns[name])
        pieces.append(
            F.when((value != "") & ~is_placeholder(value, cleaned=True), F.concat(F.lit(label + ": "), value))
        )
    return F.array_join(F.filter(F.array(*pieces), lambda piece: piece.isNotNull()), layout.SEARCH_SEPARATOR)


def assembly_query_key(c: Column | str, brand_words: list[str] | None = None) -> Column:
    """Normalize an assembly-number query: clean and upper-case, delete the
    phrases 'COMPLETE ASSEMBLY NUMBER' and 'ASSEMBLY NUMBER' and the brand
    words, keep only A-Z and 0-9, and drop one leading 'CA' when the rest
    holds a digit.  Returns '' for a query that is blank afterwards."""
    words = layout.DEFAULT_BRAND_WORDS if brand_words is None else brand_words
    text = F.upper(clean_text(c))
    for phrase in layout.ASSEMBLY_QUERY_PHRASES + [w.upper() for w in words]:
        text = F.replace(text, F.lit(phrase), F.lit(""))
    kept = F.regexp_replace(text, "[^A-Z0-9]", "")
    rest = F.substring(kept, 3, 1 << 30)
    strip_ca = kept.startswith("CA") & (F.length(kept) > 2) & rest.rlike("[0-9]")
    return F.when(strip_ca, rest).otherwise(kept)


def assembly_key(c: Column | str) -> Column:
    """Matching form of a stored assembly number: trimmed, without space, '#',
    '-', '/', '.' and tab, upper-cased; null when blank."""
    col = _col(c)
    key = F.upper(F.translate(F.trim(col), layout.ASSEMBLY_KEY_STRIP, ""))
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(None).cast("string")).otherwise(key)


def word_runs(c: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits, with repeats."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_tokens(c: Column | str) -> Column:
    """The distinct ``word_runs`` of a text."""
    return F.array_distinct(word_runs(c))
