"""Column expressions for reading box-score text and guarding arithmetic.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent, surrounded by
# optional white space.  Text such as 'NaN', 'inf', '1d' or '0x10', which
# Spark's cast would otherwise accept, does not match.
NUMBER_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$"

WHITE_SPACE = " \t\n\x0b\f\r"
# The characters that text matching the pattern consists of.
NUMBER_CHARACTERS = "0123456789+-.eE" + WHITE_SPACE

# The characters of numbers without exponent and white space, and the comma that separates texts.
USUAL_CHARACTERS = "0123456789-+.,"
# Fewer digits than a number beyond the double range has.
SHORT = 300

# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_numbers(texts: list) -> Column:
    """An array with each text read as a finite double, or NULL when it is not a plain number.

    Nearly all texts are made of digits, signs and points, which one look at all of them
    together tells; such text is a plain number or no number for the cast, and too
    short to overflow.  Otherwise each text is looked at: text made of the characters of
    plain numbers alone is either such a number or no number for the cast, and only an
    exponent beyond the double range can still overflow, which the comparison with
    infinity maps to NULL.
    """
    texts = list(map(_col, texts))
    together = F.concat_ws(",", *texts)
    usual = (F.ltrim(together, F.lit(USUAL_CHARACTERS)) == "") & (F.length(together) < SHORT)
    read = F.transform(F.array(*texts), lambda text: F.when(F.ltrim(text, F.lit(NUMBER_CHARACTERS)) == "", text).try_cast("double"))
    return F.when(usual, F.array(*[text.try_cast("double") for text in texts])).otherwise(
        F.transform(read, lambda number: F.when(F.abs(number) < F.lit(float("inf")), number)))


def read_number(c) -> Column:
    """Text read as a finite double, or NULL when it is not a plain number."""
    return F.get(read_numbers([c]), F.lit(0))


def is_number(c) -> Column:
    """True when the text reads as a finite number (NULL text gives false)."""
    return F.coalesce(read_number(c).isNotNull(), F.lit(False))


def made_and_attempted(c) -> tuple[Column, Column]:
    """The first two pieces of a ``made-attempted`` text; the second is NULL when there is no '-'."""
    c = _col(c)
    second = F.substring_index(F.substring_index(c, "-", 2), "-", -1)
    return F.substring_index(c, "-", 1), F.when(F.contains(c, F.lit("-")), second)


def split_piece(c, index: int) -> Column:
    """The made (0) or attempted (1) number of a ``made-attempted`` text."""
    return read_number(made_and_attempted(c)[index])


def is_made_attempted(c) -> Column:
    """True when the text is exactly two numbers joined by one '-'."""
    c = _col(c)
    pieces = F.split(c, "-")
    return F.coalesce(
        (F.size(pieces) == 2) & read_number(F.get(pieces, 0)).isNotNull()
        & read_number(F.get(pieces, 1)).isNotNull(),
        F.lit(False))


def strip_space(c) -> Column:
    """Remove surrounding white space (tabs and new lines included)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(_col(numerator), F.when(_col(denominator) != 0, _col(denominator)))


def sample_std(c) -> Column:
    """Sample standard deviation, 0 when fewer than two values are present."""
    return F.coalesce(F.stddev_samp(_col(c)), F.lit(0.0))


def nan_to_null(c) -> Column:
    """Map NaN to NULL (Spark's corr and divisions can give NaN)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
