"""Column expressions shared by the jobs. All are JVM-side (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a true flag accepted for ``include_intermediates``.
TRUE_SPELLINGS = ("1", "true", "t", "yes")

# File name of an association result file: score, label, group count, intermediates mode.
# The first group is greedy, so the last "_regression_" splits score from label.
RESULT_FILE_PATTERN = r"^(.*)_regression_(.*)_([0-9]+)groups_(withInter|noInter)\.csv$"

SEXES = ("male", "female")


def sex_spec(c: Column | str) -> Column:
    """A sex filter spec: trimmed, lower-cased text when it is 'male' or 'female', else null (no filter)."""
    v = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(v.isin(*SEXES), v)


def sex_label(c: Column | str) -> Column:
    """The sex filter spec as a label: 'male', 'female' or 'both'."""
    return F.coalesce(sex_spec(c), F.lit("both"))


def kind(c: Column | str) -> Column:
    """Phenotype kind used by the statistics: type text trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def truthy(c: Column | str) -> Column:
    """Robust boolean of a flag text: '1', 'true', 't', 'yes' (any case, trimmed); null is false."""
    v = F.lower(F.trim(F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("0"))))
    return v.isin(*TRUE_SPELLINGS)


def py_bool_text(c: Column) -> Column:
    """Boolean written as Python spells it ('True'/'False')."""
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def run_id(prs: Column, label: Column, groups: Column, inter: Column, normalize: Column | None = None) -> Column:
    """First 12 hex digits of SHA-1 over 'prs|label|groups|normalize|inter'."""
    normalize = F.lit(True) if normalize is None else normalize
    key = F.concat_ws("|", prs, label, groups.cast("string"), py_bool_text(normalize), py_bool_text(inter))
    return F.substring(F.sha1(key), 1, 12)


DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: Column | str) -> Column:
    """A raw text cell as a finite double; 'NA', 'NaN', empty, '-' and other non-numbers give null.

    Only decimal notation counts: a cast alone would also take '1d', '1f' and '0x1p3' as numbers.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    v = F.when(text.rlike(DECIMAL), text).try_cast("double")
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def signed_log_p(p: Column, beta: Column, odds_ratio: Column, target_type: Column) -> Column:
    """-log10(p) times the effect sign; sign from beta for 'continuous', OR-1 for 'binary' (exact case)."""
    sign = (
        F.when(target_type == "continuous", F.coalesce(F.signum(beta), F.lit(0.0)))
        .when(target_type == "binary", F.coalesce(F.signum(odds_ratio - 1), F.lit(0.0)))
        .otherwise(F.lit(0.0))
    )
    return F.when(p > 0, -F.log10(p) * sign)


def covariate_list(base: list[str], extra: Column) -> Column:
    """Base covariates then the comma items of ``extra``, trimmed, blanks dropped, each once at its first place."""
    items = F.filter(F.transform(F.split(F.coalesce(extra, F.lit("")), ","), lambda x: F.trim(x)), lambda x: x != "")
    return F.array_distinct(F.concat(F.array(*[F.lit(b) for b in base]), items))


def round_half_even(c: Column, digits: int = 6) -> Column:
    """Round halves to even, as NumPy does."""
    return F.bround(c, digits)


def fixed4(c: Column, missing: str | None = None) -> Column:
    """Four decimals ('0.1234'); ``missing`` text (or null) when the value is null."""
    txt = F.format_string("%.4f", c)
    return F.when(c.isNull(), F.lit(missing)).otherwise(txt) if missing is not None else F.when(c.isNotNull(), txt)


def sci2(c: Column) -> Column:
    """Scientific notation with two decimals ('1.23e-05')."""
    return F.when(c.isNotNull(), F.format_string("%.2e", c))
