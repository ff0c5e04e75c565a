"""Generate candidate catalogue matches for rated films with no exact key match.

Rows with the same normalized title and year are grouped into one *work*. A candidate has an identical,
misspelled or reworded title in a nearby year, or a similar synopsis in the same year.

Each search indexes a title under many blocking keys. To avoid repeating this for every nearby year, titles
are joined within *bands* of consecutive years, and the resulting pairs are filtered on their exact years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmweld.functions.text import trigram_set, word_set
from filmweld.functions.titles import title_key
from filmweld.functions.values import is_blank, parse_rating, parse_year
from filmweld.learning.evidence import (
    MAX_TYPOS,
    select_best_evidence,
    entry_comparison_struct,
    film_comparison_struct,
)
from filmweld.operators.cleaning import MATCH_KEY
from filmweld.operators.edit_distance import keys_within_distance
from filmweld.operators.prefilter import possibly_matching
from filmweld.operators.rows import with_pushdown_barrier, union_by_name
from filmweld.operators.salting import salted_join
from filmweld.operators.set_similarity import similar_sets
from filmweld.plans.fuzzy_matches import FEWEST_SYNOPSIS_WORDS, SHORTEST_RESPELLED_KEY
from filmweld.plans.inputs import load_catalog
from filmweld.plans.key_matches import YEAR_TOLERANCE
from filmweld.session import run_concurrently
from filmweld.sources.tables import FILM_RATINGS
from filmweld.sources.workspace import materialize

CANDIDATE_SIMILARITY = 2 / 3
WORK_KEY = ["spelling", "work_year"]

_UNDATED, _EVERY_YEAR = -1, -2
# Wider bands mean less row replication but larger blocks, and trigram blocks are already larger than segment blocks.
_TYPING_BAND_YEARS, _TRIGRAM_BAND_YEARS = 4, 2


@dataclass(frozen=True)
class CleanSources:
    """The catalogue and ratings sources, each read and cleaned once.

    ``films`` holds the typed catalogue rows with a title in any script, plus their ``film`` struct and work key.
    ``entries`` holds each distinct ``entry`` with a valid rating, plus its join key and highest ``rating``.
    """

    films: DataFrame
    entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CleanSources:
        # A film matched on its original title still needs a title in the export.
        title = (
            F.when(is_blank(F.col("title")), F.col("original_title"))
            .otherwise(F.col("title"))
            .alias("title")
        )
        columns = (
            "film_id",
            title,
            "genres",
            "budget",
            "revenue",
            *MATCH_KEY,
            film_comparison_struct(),
        )
        films = with_pushdown_barrier(
            load_catalog(spark, data_dir).select(*columns), "film"
        )
        films = films.select("*", *_work_key_columns("film")).dropna(subset="spelling")

        # A film's rating rows repeat its text columns, so aggregate before cleaning the text.
        grouped_ratings = FILM_RATINGS.read(spark, data_dir).groupBy(
            "name", "date", "runtime", "description"
        )
        entries = grouped_ratings.agg(
            F.min("entry_id").alias("entry_id"),
            F.max(parse_rating(F.col("rating"))).alias("top"),
        )
        key_cols = title_key(F.col("name")).alias("title_clean"), parse_year(
            F.col("date")
        ).alias("year")
        entries = entries.dropna(subset="top").select(
            "entry_id",
            F.col("top").alias("rating"),
            *key_cols,
            entry_comparison_struct(),
        )
        return cls(
            *run_concurrently(
                lambda: _materialize_text_table(films),
                lambda: _materialize_text_table(entries),
            )
        )


def _materialize_text_table(df: DataFrame) -> DataFrame:
    """Materialize a text-heavy table with zstd, since Parquet's default codec compresses text poorly."""
    return materialize(df, compression="zstd")


def _work_key_columns(struct_col: str) -> list[Column]:
    return [
        F.col(f"{struct_col}.spelling"),
        F.nvl(f"{struct_col}.year", F.lit(_UNDATED)).alias("work_year"),
    ]


def candidate_pairs(sources: CleanSources) -> DataFrame:
    """Pair each rated work that has no exact key match with candidate catalogue works, and compute match features.

    Each row has the catalogue work's ``spelling`` and ``work_year``, the ``rated_work`` with its highest
    ``letterboxd_rating`` and a representative ``entry_id``, and the ``film_id`` and match features of the
    catalogue work's best-matching row.
    """
    films = sources.films
    unmatched = salted_join(
        sources.entries, films.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_anti"
    )
    # Untitled entries are grouped into one work only if they have the same synopsis.
    untitled_key = F.when(
        F.col("entry.spelling").isNull(), F.xxhash64("entry.synopsis")
    ).alias("nameless")
    unmatched = _materialize_text_table(
        unmatched.withColumn(
            "rated_work", F.struct(*_work_key_columns("entry"), untitled_key)
        )
    )
    works = unmatched.groupBy("rated_work").agg(
        F.min("entry_id").alias("entry_id"),
        F.max("rating").alias("letterboxd_rating"),
        F.avg("entry.minutes").alias("minutes"),
        F.max("entry.synopsis").alias("any_synopsis"),
    )
    works = _materialize_text_table(works)

    index_texts, query_texts = run_concurrently(
        lambda: _build_index_texts(films), lambda: _build_query_texts(works, unmatched)
    )
    fuzzy_candidates = run_concurrently(
        lambda: _edit_distance_candidates(index_texts, works),
        lambda: _token_similarity_candidates(index_texts, query_texts),
    )
    candidates = union_by_name(
        [_exact_title_candidates(films, works), *fuzzy_candidates]
    )
    pairs = _materialize_text_table(
        candidates.groupBy("rated_work", *WORK_KEY).agg(
            F.max("synopsis").alias("synopsis")
        )
    )
    candidates = pairs.join(works, "rated_work")
    entry = F.struct(
        "rated_work.spelling",
        F.nullif("rated_work.work_year", F.lit(_UNDATED)).alias("year"),
        "minutes",
        F.coalesce("synopsis", "any_synopsis").alias("synopsis"),
    )
    candidates = candidates.select(
        "rated_work", *WORK_KEY, "entry_id", "letterboxd_rating", entry.alias("entry")
    )
    versions = (
        possibly_matching(films, pairs, WORK_KEY)
        .groupBy(*WORK_KEY, "film")
        .agg(F.min("film_id").alias("film_id"))
    )
    return select_best_evidence(
        salted_join(versions, candidates, WORK_KEY, sample_from=films),
        ["rated_work", *WORK_KEY],
    )


def _exact_title_candidates(films: DataFrame, works: DataFrame) -> DataFrame:
    """Find pairs that match on title or original title, where the years are within tolerance or one is unknown."""
    titles = F.array_distinct(F.array("spelling", "film.original_spelling"))
    query_titles = works.select(F.col("rated_work.spelling").alias("text"))
    index_keys = possibly_matching(
        films.select(*WORK_KEY, F.explode(titles).alias("text")), query_titles, ["text"]
    ).distinct()
    index_keys = index_keys.withColumn(
        "year", F.explode(F.array("work_year", F.lit(_EVERY_YEAR)))
    )
    year = F.col("rated_work.work_year")
    years = F.when(year == _UNDATED, F.lit([_EVERY_YEAR])).otherwise(
        F.array_append(_years_within_tolerance(year), _UNDATED)
    )
    query_keys = works.select(
        "rated_work",
        F.col("rated_work.spelling").alias("text"),
        F.explode(years).alias("year"),
    )
    return index_keys.join(query_keys, ["text", "year"]).select("rated_work", *WORK_KEY)


def _years_within_tolerance(year: Column) -> Column:
    return F.when(year == _UNDATED, F.array(year)).otherwise(
        F.sequence(year - YEAR_TOLERANCE, year + YEAR_TOLERANCE)
    )


def _year_band(year: Column, width: int) -> Column:
    return F.floor(year / width).cast("int")


def _bands_within_tolerance(year: Column, width: int) -> Column:
    return F.sequence(
        _year_band(year - YEAR_TOLERANCE, width),
        _year_band(year + YEAR_TOLERANCE, width),
    )


def _build_index_texts(films: DataFrame) -> DataFrame:
    """Build one ``item`` per distinct title or synopsis and year. A shared synopsis maps to its first work by title."""
    texts = F.explode(
        F.array_compact(F.array("spelling", _tokenize_synopsis(F.col("film.synopsis"))))
    ).alias("text")
    index_texts = (
        films.select(texts, *WORK_KEY)
        .groupBy("text", "work_year")
        .agg(F.min("spelling").alias("spelling"))
    )
    return _materialize_text_table(
        index_texts.withColumn("item", F.monotonically_increasing_id())
    )


def _build_query_texts(works: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Build one ``item`` per rated work's title in each nearby year band, and one per synopsis in its exact year."""
    title = F.col("rated_work.spelling")
    year = F.col("rated_work.work_year")
    synopsis = F.col("entry.synopsis")
    bands = F.explode(_bands_within_tolerance(year, _TRIGRAM_BAND_YEARS))
    titles = works.select(
        "rated_work", title.alias("text"), bands.alias("year")
    ).dropna(subset="text")
    synopses = unmatched.select(
        "rated_work",
        _tokenize_synopsis(synopsis).alias("text"),
        year.alias("year"),
        synopsis,
    )
    query_texts = union_by_name(
        [titles, with_pushdown_barrier(synopses).dropna(subset="text").distinct()]
    )
    return _materialize_text_table(
        query_texts.withColumn("item", F.monotonically_increasing_id())
    )


def _tokenize_synopsis(synopsis: Column) -> Column:
    """Join the distinct words, or return null if too few. Spaces distinguish the result from a normalized title."""

    def join_words(words: Column) -> Column:
        return F.when(
            F.size(words) >= FEWEST_SYNOPSIS_WORDS,
            F.array_join(F.sort_array(words), " "),
        )

    return F.transform(F.array(word_set(synopsis)), join_words)[0]


def _edit_distance_candidates(index_texts: DataFrame, works: DataFrame) -> DataFrame:
    """Find pairs by title edit distance. The index side has fewer blocking keys, so it is replicated across bands."""
    title = F.col("rated_work.spelling")
    year = F.col("rated_work.work_year")
    index_titles = index_texts.filter(~F.col("text").contains(" ")).select(*WORK_KEY)
    bands = F.explode(_bands_within_tolerance(F.col("work_year"), _TYPING_BAND_YEARS))
    index_keys = index_titles.select("spelling", bands).toDF("title_clean", "year")
    query_keys = works.select(
        "rated_work",
        title.alias("title_clean"),
        _year_band(year, _TYPING_BAND_YEARS).alias("year"),
    )
    query_keys = query_keys.filter(F.length("title_clean") >= SHORTEST_RESPELLED_KEY)
    pairs = (
        keys_within_distance(index_keys, query_keys, MAX_TYPOS)
        .drop("distance")
        .distinct()
    )
    pairs = pairs.join(
        query_keys.withColumnRenamed("title_clean", "sought_key"),
        ["sought_key", "year"],
    )
    pairs = pairs.select(
        "rated_work", "known_key", F.explode(_years_within_tolerance(year))
    ).toDF("rated_work", *WORK_KEY)
    return materialize(pairs.join(index_titles, WORK_KEY, "left_semi"))


def _token_similarity_candidates(
    index_texts: DataFrame, query_texts: DataFrame
) -> DataFrame:
    """Find pairs by title trigram similarity, which tolerates moved or missing words, or synopsis word similarity."""

    def tokenize(text: Column) -> Column:
        return F.when(text.contains(" "), F.split(text, " ")).otherwise(
            trigram_set(text)
        )

    year = F.col("work_year")
    has_min_length = F.length("text") >= 3
    year_key = F.when(F.col("text").contains(" "), year).otherwise(
        _year_band(year, _TRIGRAM_BAND_YEARS)
    )
    index_texts = index_texts.withColumn("year", year_key)
    pairs = similar_sets(
        query_texts.filter(has_min_length),
        index_texts.filter(has_min_length),
        tokenize,
        CANDIDATE_SIMILARITY,
    )
    pairs = pairs.select(
        "left_rated_work", "right_spelling", "right_work_year", "left_synopsis"
    )
    within_year_tolerance = F.array_contains(
        _years_within_tolerance(F.col("rated_work.work_year")), year
    )
    return pairs.toDF("rated_work", *WORK_KEY, "synopsis").filter(within_year_tolerance)
