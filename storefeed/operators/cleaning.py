"""The three cleaning profiles of the listing feed.

``lenient`` nulls unreadable values and rejects records it cannot parse, with a
reason; ``strict`` marks every record that must abort an all-or-nothing load;
``step`` rewrites three columns of a headed CSV read in place. Each is one
narrow projection: no shuffle, no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefeed.functions import values as V
from storefeed.operators import records
from storefeed.schemas import APP_COLUMNS, HEADER_LINE

TEXT_COLUMNS = ["app", "category", "type", "content_rating", "genres", "current_ver", "android_ver"]

# Causes of a lenient reject, in the order they are checked.
REJECT_REASONS = ["malformed", "too_few_fields", "reviews", "size", "price"]


def _field(values: str, name: str) -> Column:
    return F.get(F.col(values), APP_COLUMNS.index(name))


def typed_lenient(values: str) -> dict[str, Column]:
    """The 13 typed columns of the lenient profile from an array of field values."""
    def f(name: str) -> Column:
        return _field(values, name)

    out = {name: f(name) for name in TEXT_COLUMNS}
    out.update(
        rating=V.clean_rating(f("rating")),
        reviews=V.clean_reviews(f("reviews")),
        size=V.size_mb_lenient(f("size")),
        installs=V.clean_installs(f("installs"), bits=32),
        price=V.clean_price(f("price")),
        last_updated=V.parse_date_lenient(f("last_updated")),
    )
    return {name: out[name] for name in APP_COLUMNS}


def lenient_outcome(value: Column, well_formed: Column, values: str,
                    typed: dict[str, Column] | None = None) -> tuple[Column, Column, dict[str, Column]]:
    """``(outcome, reason, typed columns)`` of one line under the lenient profile.

    ``well_formed`` and ``values`` are the line's split (see
    ``records.with_split``); ``typed`` are its typed columns, computed from
    ``values`` when not given. ``outcome`` is ``empty``, ``header``,
    ``rejected`` or ``kept``.
    """
    n = F.size(values)
    typed = typed or typed_lenient(values)
    reason = (
        F.when(~well_formed, F.lit("malformed"))
        .when(n < records.WIDTH, F.lit("too_few_fields"))
        .when(typed["reviews"].isNull(), F.lit("reviews"))
        .when(_field(values, "size") == "", F.lit("size"))
        .when(typed["price"].isNull(), F.lit("price"))
    )
    outcome = (
        F.when(value == "", F.lit("empty"))
        .when(value == F.lit(HEADER_LINE), F.lit("header"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("kept"))
    )
    return outcome, F.when(outcome == "rejected", reason), typed


def judge_lenient(df: DataFrame, value: str = "value") -> DataFrame:
    """Judge each line (or record) alone under the lenient profile.

    Adds ``outcome`` (``empty``, ``header``, ``rejected`` or ``kept``),
    ``reason`` for rejects, and the 13 typed app columns for kept lines.
    Every input row gives exactly one output row. The split and each typed
    value are computed once per line: the split and the outcome in generator
    stages, which every consumer needs, the typed values in a projection that
    is pruned when a consumer does not read them.
    """
    split = records.with_split(df, value)
    converted = {f"_t_{name}": col for name, col in typed_lenient("_values").items()
                 if name not in TEXT_COLUMNS}
    split = records.project_once(split, converted)
    typed = {name: (F.col(f"_t_{name}") if f"_t_{name}" in converted else _field("_values", name))
             for name in APP_COLUMNS}
    outcome, reason, typed = lenient_outcome(F.col(value), F.col("_well_formed"), "_values", typed)
    judged = records.materialize(split, {"outcome": outcome, "reason": reason})
    return judged.select(
        *df.columns,
        "outcome",
        "reason",
        *[F.when(F.col("outcome") == "kept", col).alias(name) for name, col in typed.items()],
    )


def clean_lenient(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Kept lines as typed app rows, preceded by the ``keep`` columns."""
    keep = [c for c in df.columns if c != value] if keep is None else keep
    return judge_lenient(df, value).where(F.col("outcome") == "kept").select(*keep, *APP_COLUMNS)


def rejected_rows(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Lines the lenient profile cannot parse, unchanged, with the first cause."""
    keep = [c for c in df.columns if c != value] if keep is None else keep
    return (
        judge_lenient(df, value)
        .where(F.col("outcome") == "rejected")
        .select(*keep, value, "reason")
    )


# ---------------------------------------------------------------- strict

# A NaN rating text (any case, optional sign and blanks): null, not a failure, in a strict load.
NAN_TEXT = r"(?i)\A[\x00-\x20]*[+-]?nan[\x00-\x20]*\z"


STRICT_CONVERTED = ["rating", "size", "price", "installs", "last_updated"]


def strict_parts(fields: str) -> dict[str, Column]:
    """Conversions of a padded record under the strict profile, and their checks.

    Keys: the five converted columns, plus ``rating_ok`` and ``size_ok``.
    """
    def f(name: str) -> Column:
        return _field(fields, name)

    rating_text = f("rating")
    rating = V.clean_rating(rating_text)
    size, size_ok = V.size_mb_strict(f("size"))
    return {
        "rating": rating,
        "rating_ok": rating_text.isNotNull() & (rating_text != "") & (rating_text.rlike(NAN_TEXT) | rating.isNotNull()),
        "size": size,
        "size_ok": f("size").isNotNull() & size_ok,
        "price": V.clean_price(f("price")),
        "installs": V.clean_installs(f("installs"), bits=64),
        "last_updated": V.parse_date_strict(f("last_updated")),
    }


def strict_ok(parts: dict[str, Column]) -> Column:
    """A record converts under the strict profile: Rating and Size pass their checks,
    and Price, Installs and Last Updated all convert.
    """
    ok = (parts["rating_ok"] & parts["size_ok"] & parts["price"].isNotNull()
          & parts["installs"].isNotNull() & parts["last_updated"].isNotNull())
    return F.coalesce(ok, F.lit(False))


def strict_stage(df: DataFrame, fields: str, prefix: str = "_s_") -> tuple[DataFrame, dict[str, Column]]:
    """Add the strict conversions and checks of ``fields``, computed once per record."""
    parts = strict_parts(fields)
    staged = records.project_once(df, {prefix + k: v for k, v in parts.items()})
    return staged, {k: F.col(prefix + k) for k in parts}


def clean_strict(df: DataFrame, fields: str = "fields") -> DataFrame:
    """Convert padded records under the strict profile and mark failures.

    A record fails (``ok`` false, converted columns null) when Rating is
    missing, empty or not a number (NaN gives null), Size or Price do not
    convert, Installs is not a 64-bit integer, or Last Updated is not a full
    ``Month d, yyyy`` date. Reviews stays text; other fields stay as split.
    Conversions run once per record, in their own projection.
    """
    staged, parts = strict_stage(df, fields)
    ok = strict_ok(parts)
    cols = [
        (F.when(ok, parts[name]) if name in STRICT_CONVERTED else _field(fields, name)).alias(name)
        for name in APP_COLUMNS
    ]
    return staged.select(*[c for c in df.columns if c != fields], ok.alias("ok"), *cols)


def strict_outcome(line_no: Column, value: Column, fields: str, parts: dict[str, Column] | None = None) -> Column:
    """``drop``, ``fail`` or ``kept`` of a line in a strict load, from its padded fields."""
    ok = strict_ok(parts or strict_parts(fields))
    reviews_ok = V.integer_number(_field(fields, "reviews"), bits=64).isNotNull()
    dropped = (line_no == 1) | (value == "") | records.numeric_category(_field(fields, "category"))
    return F.when(dropped, F.lit("drop")).when(~ok | ~reviews_ok, F.lit("fail")).otherwise(F.lit("kept"))


def strict_records(lines: DataFrame, line_no: str = "line_no", value: str = "value") -> DataFrame:
    """Lines a strict load converts: each file's first line and empty lines dropped,
    split by position, shifted rows (numeric Category) dropped.
    """
    body = lines.where((F.col(line_no) > 1) & (F.col(value) != ""))
    return records.drop_numeric_category(records.split_padded(body, value))


# ---------------------------------------------------------------- step


def step_failures(installs: Column, last_updated: Column, size: Column) -> Column:
    """True when a step-read row must fail its file."""
    _, size_ok = V.size_mb_step(size)
    installs_bad = V.clean_installs(installs, bits=64).isNull()
    date_bad = last_updated.isNotNull() & V.parse_date_strict(last_updated).isNull()
    return installs_bad | date_bad | ~size_ok


def clean_step_columns(df: DataFrame) -> DataFrame:
    """Rewrite Installs, Last Updated and Size in place; other columns stay text."""
    size, _ = V.size_mb_step(F.col("size"))
    return df.withColumns({
        "installs": V.clean_installs(F.col("installs"), bits=64),
        "last_updated": V.parse_date_strict(F.col("last_updated")),
        "size": size,
    })
