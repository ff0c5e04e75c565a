"""Repair a published dataset that was written without quoting the commas in its titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.titles import export_title
from filmweld.functions.values import MAX_RATING, MIN_RATING, parse_number
from filmweld.operators.cleaning import DATASET_COLUMNS, DEFAULT_MIN_AMOUNT
from filmweld.operators.rows import first_per_group, named_struct, union_by_name
from filmweld.operators.salting import salted_join
from filmweld.plans.inputs import load_catalog
from filmweld.sources.csv_files import write_csv
from filmweld.sources.tables import PUBLISHED_FILMS, write_table
from filmweld.sources.workspace import new_workspace_path, materialize, temporary_steps

# Signals of a column shift: the title fragments start with a space, the rejoined title is in the
# catalogue, the genres are plausible, and the rating is valid.
MIN_REPAIR_SIGNALS = 2


@temporary_steps()
def repair_shifted_export_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Realign columns shifted by unquoted commas in published titles, and re-export the full dataset.

    Each such comma shifted the following fields one column to the right and dropped the last one. The
    result has one row per published row. ``shift`` is the number of columns by which its fields were
    moved back, or 0 for an unchanged row. ``restored`` lists the lost amounts that were backfilled from
    the catalogue, which happens only when the catalogue's films with that title agree on the value.
    """
    output_dir = output_dir or new_workspace_path(spark, "repaired")
    published_df = PUBLISHED_FILMS.read(spark, data_dir).withColumn(
        "row", F.struct(*DATASET_COLUMNS)
    )
    # A shifted row has text in the rating column, and at best a rating in the budget column.
    is_suspect = (
        F.col("genres").isNotNull()
        & ~_is_rating("letterboxd_rating")
        & ~_is_amount("budget")
    )
    suspect_df = materialize(published_df.filter(is_suspect).select("row"))
    repairs = _select_best_repairs(
        suspect_df.distinct(), _catalog_amounts(load_catalog(spark, data_dir))
    )

    empty_array = F.array().cast("array<string>")
    result_df = union_by_name(
        [
            published_df.filter(~is_suspect).select("row"),
            salted_join(suspect_df, repairs, ["row"], "left"),
        ]
    )
    result_df = result_df.withColumn("row", F.coalesce("repaired", "row")).select(
        "row.*",
        F.coalesce("shift", F.lit(0)).alias("shift"),
        F.coalesce("restored", empty_array).alias("restored"),
    )
    result_df = write_table(result_df, f"{output_dir}/repaired_rows")
    write_csv(result_df.select(*DATASET_COLUMNS), f"{output_dir}/repaired_export")
    return result_df


def _is_rating(col_name: str) -> Column:
    return F.coalesce(
        parse_number(F.col(col_name)).between(MIN_RATING, MAX_RATING), F.lit(False)
    )


def _is_amount(col_name: str) -> Column:
    return F.coalesce(parse_number(F.col(col_name)) >= DEFAULT_MIN_AMOUNT, F.lit(False))


def _repair_candidates() -> Column:
    """Return an array of candidate rows that undo a shift of one, two or three columns."""
    fields = [F.col("row")[name] for name in DATASET_COLUMNS]
    candidates = []
    for shift in (1, 2, 3):
        fragments = fields[1 : shift + 1]
        realigned_fields = fields[shift + 1 :] + [F.lit(None).cast("string")] * shift
        candidates.append(
            named_struct(
                shift=shift,
                spaced=F.forall(
                    F.array(*fragments),
                    lambda x: F.coalesce(x.rlike(r"\A \S"), F.lit(False)),
                ),
                title=F.concat_ws(",", fields[0], *fragments),
                **dict(zip(DATASET_COLUMNS[1:], realigned_fields)),
            )
        )
    return F.array(*candidates)


def _catalog_amounts(catalog: DataFrame) -> DataFrame:
    """Return the unambiguous amounts for titles containing a comma, per ``known_budget`` (0 means all budgets)."""
    films = catalog.filter(F.col("title").contains(",")).select(
        export_title(F.col("title")).alias("title"),
        *(
            F.when(F.col(name) >= DEFAULT_MIN_AMOUNT, F.col(name)).alias(name)
            for name in ("budget", "revenue")
        ),
    )
    films = films.withColumn(
        "known_budget", F.explode(F.array_compact(F.array(F.lit(0.0), "budget")))
    )
    unambiguous_amounts = [
        F.when(F.min(name) == F.max(name), F.min(name).cast("string")).alias(
            f"listed_{name}"
        )
        for name in ("budget", "revenue")
    ]
    return materialize(films.groupBy("title", "known_budget").agg(*unambiguous_amounts))


def _select_best_repairs(suspect_df: DataFrame, amounts: DataFrame) -> DataFrame:
    """Select the highest-scoring candidate for each suspect row, requiring at least ``MIN_REPAIR_SIGNALS`` signals."""
    by_title = (
        amounts.filter(F.col("known_budget") == 0)
        .withColumn("listed", F.lit(True))
        .drop("known_budget")
    )
    by_budget = amounts.filter(F.col("known_budget") > 0).select(
        "title", "known_budget", F.col("listed_revenue").alias("revenue_of_budget")
    )
    candidates = (
        suspect_df.select("row", F.inline(_repair_candidates()))
        .withColumn("known_budget", parse_number(F.col("budget")))
        .join(by_title, "title", "left")
        .join(by_budget, ["title", "known_budget"], "left")
    )
    # Genres start with a word; "NaN", "Infinity" and "N/A" are excluded because they represent invalid numbers.
    has_genres = F.col("genres").rlike(r"\A(?!NaN|Infinity)\p{L}{2}")
    signals = [
        F.col("spaced"),
        F.col("listed"),
        has_genres,
        _is_rating("letterboxd_rating"),
    ]
    candidates = candidates.withColumn(
        "evidence", sum(F.coalesce(signal.cast("int"), F.lit(0)) for signal in signals)
    )

    budget = F.when(F.col("shift") > 1, F.col("listed_budget"))
    revenue = F.coalesce("revenue_of_budget", "listed_revenue")
    repaired_row = F.struct(
        "title",
        "genres",
        "letterboxd_rating",
        F.coalesce("budget", budget).alias("budget"),
        revenue.alias("revenue"),
    )
    restored_cols = F.array_compact(
        F.array(
            F.when(budget.isNotNull(), "budget"), F.when(revenue.isNotNull(), "revenue")
        )
    )
    eligible_df = candidates.filter(F.col("evidence") >= MIN_REPAIR_SIGNALS).select(
        "row",
        "evidence",
        "shift",
        repaired_row.alias("repaired"),
        restored_cols.alias("restored"),
    )
    return first_per_group(
        eligible_df, ["row"], [-F.col("evidence"), F.col("shift")]
    ).drop("evidence")
