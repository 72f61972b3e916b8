"""Football player ratings, one row per player per edition (editions 15..22
read together and tagged by ``edition``).

Money columns arrive as text (``850000.0``, ``1.25E7``, blank or NULL); they are
read with :func:`lakelens.functions.parse_number`, so bad cells become NULL
instead of failing or silently truncating. Most analyses look at one edition;
the filter on ``edition`` reaches the Parquet scan (and prunes partitions when
the table is stored partitioned by edition)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.functions import integer_text, is_blank, parse_number, truncate_whole
from lakelens.operators.ranking import top_k
from lakelens.sources.files import scan_editions
from lakelens.sources.tables import read_table

LATEST = 22
FIRST = 15

EDITION_COLUMNS = ["sofifa_id", "edition", "short_name", "long_name", "player_positions", "overall",
                   "potential", "value_eur", "wage_eur", "age", "dob", "height_cm", "weight_kg",
                   "club_name", "league_name", "nationality_name", "preferred_foot"]


# The columns of an edition's file; the edition itself stands in the file's name.
PLAYER_FILE_SCHEMA = (
    "sofifa_id BIGINT, short_name STRING, long_name STRING, player_positions STRING, overall INT, potential INT, "
    "value_eur STRING, wage_eur STRING, age INT, dob DATE, height_cm INT, weight_kg INT, club_name STRING, "
    "league_name STRING, nationality_name STRING, preferred_foot STRING")


def edition(players: DataFrame, number: int = LATEST) -> DataFrame:
    return players.where(F.col("edition") == number)


def wage(c: str = "wage_eur") -> Column:
    return parse_number(c)


def _nationality_last() -> Column:
    return F.col("nationality_name").asc_nulls_last()


# Loading and conversion ----------------------------------------------------

def players_editions_load(players: DataFrame) -> DataFrame:
    """All editions typed: copies dropped, so (sofifa_id, edition) is a key;
    money text read as numbers."""
    distinct = players.dropDuplicates(["sofifa_id", "edition"])
    return distinct.select(*[parse_number(c).alias(c) if c in ("value_eur", "wage_eur") else F.col(c)
                             for c in EDITION_COLUMNS])


def unparsable_money(players: DataFrame) -> DataFrame:
    """Per edition, money cells that are present but do not read as numbers."""
    distinct = players.dropDuplicates(["sofifa_id", "edition"])
    bad = {c: (~is_blank(c) & parse_number(c).isNull()).cast("int") for c in ("value_eur", "wage_eur")}
    return distinct.groupBy("edition").agg(
        F.sum(bad["value_eur"]).alias("value_eur_unparsable"),
        F.sum(bad["wage_eur"]).alias("wage_eur_unparsable"))


def write_editions(typed: DataFrame, path: str) -> None:
    """Store the typed table as Parquet partitioned by edition."""
    typed.write.mode("overwrite").partitionBy("edition").parquet(path)


def players_edition_files_load(spark: SparkSession, pattern: str, path: str) -> DataFrame:
    """Load one CSV file per edition (named by its number, written by
    :func:`lakelens.sources.files.write_table`), store the typed table as Parquet
    partitioned by edition under ``path``, and return it."""
    players = scan_editions(spark, pattern, PLAYER_FILE_SCHEMA, exact=True)
    write_editions(players_editions_load(players), path)
    return spark.read.parquet(path).select(*EDITION_COLUMNS)


def players_convert(players: DataFrame, number: int = LATEST) -> DataFrame:
    """One edition projected to name, value, wage and nationality, typed."""
    return edition(players, number).select(
        "short_name", parse_number("value_eur").alias("value_eur"),
        wage().alias("wage_eur"), "nationality_name")


def players_money_validation(players: DataFrame) -> DataFrame:
    """Per (edition, money field): rows, missing cells, cells an integer read
    would turn into NULL although they are numbers, and unparsable cells."""
    cells = players.select("edition", F.explode(F.array(
        F.struct(F.lit("value_eur").alias("field"), F.col("value_eur").alias("text")),
        F.struct(F.lit("wage_eur").alias("field"), F.col("wage_eur").alias("text")))).alias("c"))
    text = F.col("c.text")
    missing = is_blank(text)
    number = parse_number(text).isNotNull()
    return cells.groupBy("edition", F.col("c.field").alias("field")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(missing.cast("int")).cast("bigint").alias("missing"),
        F.sum((~missing & number & ~integer_text(text)).cast("int")).cast("bigint").alias("not_integer"),
        F.sum((~missing & ~number).cast("int")).cast("bigint").alias("unparsable"))


def players_describe_money(players: DataFrame, number: int = LATEST) -> DataFrame:
    """count, mean, stddev, min and max of the raw money text, as text: count
    is non-NULL cells, mean and sample stddev are over cells that read as
    numbers, min and max compare the text itself."""
    rows = edition(players, number)
    stats = []
    for c in ("value_eur", "wage_eur"):
        stats += [F.count(c).cast("string").alias(f"{c}_count"),
                  F.avg(parse_number(c)).cast("string").alias(f"{c}_mean"),
                  F.stddev_samp(parse_number(c)).cast("string").alias(f"{c}_stddev"),
                  F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    one_row = rows.agg(*stats)
    summaries = ["count", "mean", "stddev", "min", "max"]
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("summary"), F.col(f"value_eur_{s}").alias("value_eur"),
                 F.col(f"wage_eur_{s}").alias("wage_eur")) for s in summaries])).alias("r")
    ).select("r.summary", "r.value_eur", "r.wage_eur")


# Head counts and top lists -----------------------------------------------------

def players_by_foot(players: DataFrame) -> DataFrame:
    return edition(players).groupBy("preferred_foot").agg(F.count(F.lit(1)).alias("count"))


def _top_players(players: DataFrame, number: int, order: list[Column], n: int,
                 columns: list[str | Column]) -> DataFrame:
    return top_k(edition(players, number), order + [F.col("sofifa_id").asc()], n).select(*columns)


def _money_columns() -> list[Column]:
    return [F.col("short_name"), F.col("overall"), F.col("potential"),
            parse_number("value_eur").alias("value_eur"), wage().alias("wage_eur")]


def players_top_overall(players: DataFrame, n: int = 20) -> DataFrame:
    return _top_players(players, LATEST, [F.col("overall").desc()], n, _money_columns())


def players_top_wage(players: DataFrame, n: int = 20) -> DataFrame:
    return _top_players(players, LATEST, [wage().desc_nulls_last()], n, _money_columns())


def players_top_value(players: DataFrame, n: int = 20) -> DataFrame:
    return _top_players(players, LATEST, [parse_number("value_eur").desc_nulls_last()], n, _money_columns())


def players_top_potential(players: DataFrame, number: int = FIRST, n: int = 20) -> DataFrame:
    return _top_players(players, number, [F.col("potential").desc()], n,
                        ["short_name", "overall", "potential"])


# Editions compared -------------------------------------------------------------

def edition_pairs(players: DataFrame, a: int = FIRST, b: int = LATEST) -> DataFrame:
    """Every edition-``a`` row paired with every edition-``b`` row of the same
    player, with the rating gain and the later rating minus earlier potential."""
    left = edition(players, a).select(
        "sofifa_id", F.col("short_name").alias(f"short_name_{a}"),
        F.col("overall").alias(f"overall_{a}"), F.col("potential").alias(f"potential_{a}"))
    right = edition(players, b).select(
        "sofifa_id", F.col("short_name").alias(f"short_name_{b}"),
        F.col("overall").alias(f"overall_{b}"), F.col("potential").alias(f"potential_{b}"))
    return left.join(right, "sofifa_id").select(
        "sofifa_id", f"short_name_{a}", f"overall_{a}", f"potential_{a}",
        f"short_name_{b}", f"overall_{b}", f"potential_{b}",
        (F.col(f"overall_{b}") - F.col(f"overall_{a}")).alias("evolution"),
        (F.col(f"overall_{b}") - F.col(f"potential_{a}")).alias("potential_vs_actual"))


def players_evolution(players: DataFrame, a: int = FIRST, b: int = LATEST, n: int = 20) -> DataFrame:
    return top_k(edition_pairs(players, a, b), [F.col("evolution").desc(), F.col("sofifa_id").asc()], n)


def players_reached_potential(players: DataFrame, a: int = FIRST, b: int = LATEST,
                              n: int = 20) -> DataFrame:
    reached = edition_pairs(players, a, b).where(F.col("potential_vs_actual") >= 0)
    return top_k(reached, [F.col("potential_vs_actual").desc(), F.col("sofifa_id").asc()], n)


def players_near_potential(players: DataFrame, tolerance: int = 1, a: int = FIRST,
                           b: int = LATEST) -> DataFrame:
    return edition_pairs(players, a, b).where(F.abs("potential_vs_actual") <= tolerance)


def players_wage_comparison(players: DataFrame, a: int = FIRST, b: int = LATEST) -> DataFrame:
    return (players.where(F.col("edition").isin(a, b)).groupBy("edition")
            .agg(F.avg(wage()).alias("avg_wage_eur")))


def players_wage_trend(players: DataFrame) -> DataFrame:
    return players.groupBy("edition").agg(F.avg(wage()).alias("avg_wage"))


def country_wage_trend(players: DataFrame) -> DataFrame:
    return players.groupBy("edition", "nationality_name").agg(
        F.count(F.lit(1)).alias("players"), F.avg(wage()).alias("avg_wage"))


# Nationalities -------------------------------------------------------------------

def country_counts(players: DataFrame, number: int = LATEST) -> DataFrame:
    return edition(players, number).groupBy("nationality_name").agg(F.count(F.lit(1)).alias("count"))


def players_per_country(players: DataFrame, n: int = 20) -> DataFrame:
    return top_k(country_counts(players), [F.col("count").desc(), _nationality_last()], n)


def players_least_countries(players: DataFrame, n: int = 20) -> DataFrame:
    return top_k(country_counts(players), [F.col("count").asc(), _nationality_last()], n)


def players_small_countries(players: DataFrame, below: int = 10) -> DataFrame:
    return country_counts(players).agg(
        F.count(F.when(F.col("count") < below, F.lit(1))).alias("nb_countries"))


def country_scores(players: DataFrame) -> DataFrame:
    return edition(players).groupBy("nationality_name").agg(
        F.avg("overall").alias("avg_score"), F.count(F.lit(1)).alias("count"))


def players_score_by_country(players: DataFrame, n: int = 20) -> DataFrame:
    return top_k(country_scores(players), [F.col("avg_score").desc_nulls_last(), _nationality_last()], n)


def players_score_by_large_country(players: DataFrame, min_count: int = 50, n: int = 20,
                                   count_col: str | None = None) -> DataFrame:
    """Mean rating per nationality with more than ``min_count`` players. With
    ``count_col``, the size counts non-NULL values of that column and the
    columns are named ``overall_avg`` and ``nb_players``."""
    if count_col is None:
        large = country_scores(players).where(F.col("count") > min_count)
        return top_k(large, [F.col("avg_score").desc_nulls_last(), _nationality_last()], n)
    scores = edition(players).groupBy("nationality_name").agg(
        F.avg("overall").alias("overall_avg"), F.count(count_col).alias("nb_players"))
    large = scores.where(F.col("nb_players") > min_count)
    return top_k(large, [F.col("overall_avg").desc_nulls_last(), _nationality_last()], n)


def players_in_large_countries(players: DataFrame, min_count: int = 50) -> DataFrame:
    large = country_scores(players).where(F.col("count") > min_count)
    return large.agg(F.sum("count").alias("nb_players"))


def _money_by_country(players: DataFrame, column: str, alias: str, min_count: int, n: int) -> DataFrame:
    per_country = edition(players).groupBy("nationality_name").agg(
        F.avg(truncate_whole(parse_number(column))).alias(alias), F.count(F.lit(1)).alias("count"))
    large = per_country.where(F.col("count") > min_count)
    return top_k(large, [F.col(alias).desc_nulls_last(), _nationality_last()], n)


def players_wage_by_country(players: DataFrame, min_count: int = 10, n: int = 20) -> DataFrame:
    return _money_by_country(players, "wage_eur", "avg_wage", min_count, n)


def players_value_by_country(players: DataFrame, min_count: int = 10, n: int = 20) -> DataFrame:
    return _money_by_country(players, "value_eur", "avg_value", min_count, n)


def players_best_by_country(players: DataFrame, n: int = 10) -> DataFrame:
    """Highest potential per nationality and the player holding it (ties to
    the lowest sofifa_id); the ``n`` nationalities with the highest."""
    best = edition(players).groupBy("nationality_name").agg(
        F.min_by("short_name", F.struct(-F.col("potential"), F.col("sofifa_id"))).alias("country_best"),
        F.max("potential").alias("max_potential"))
    return top_k(best, [F.col("max_potential").desc_nulls_last(), _nationality_last()], n)


def players_total_wage_by_country(players: DataFrame, n: int = 20) -> DataFrame:
    totals = edition(players).groupBy("nationality_name").agg(F.sum(wage()).alias("total_wage"))
    return top_k(totals, [F.col("total_wage").desc_nulls_last(), _nationality_last()], n)


def players_club_value(players: DataFrame, n: int = 20) -> DataFrame:
    totals = edition(players).groupBy("club_name").agg(
        F.sum(parse_number("value_eur")).alias("total_team_value"))
    return top_k(totals, [F.col("total_team_value").desc_nulls_last(), F.col("club_name").asc_nulls_last()], n)


def players_wage_quantiles(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile wage per nationality. The
    quantile sketch is mergeable, so each task summarises its rows before the
    shuffle; a nationality holding a large share of rows costs one sketch."""
    wages = edition(players).select("nationality_name", wage().alias("w")).where(F.col("w").isNotNull())
    q = F.percentile_approx("w", [0.5, 0.9], accuracy)
    return (wages.groupBy("nationality_name").agg(F.count(F.lit(1)).alias("wages"), q.alias("q"))
            .select("nationality_name", "wages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


# High earners ----------------------------------------------------------------------

def high_earners(players: DataFrame, min_wage: float = 100_000, country: str | None = None) -> DataFrame:
    rows = edition(players)
    if country is not None:
        rows = rows.where(F.col("nationality_name") == country)
    return rows.withColumn("_wage", wage()).where(F.col("_wage") > min_wage)


def players_high_earner_count(players: DataFrame, min_wage: float = 100_000) -> DataFrame:
    return high_earners(players, min_wage).agg(F.count(F.lit(1)).alias("nb_players"))


def players_high_earner_avg(players: DataFrame, min_wage: float = 100_000) -> DataFrame:
    return high_earners(players, min_wage).agg(F.avg("_wage").alias("top_avg_weekly_wage_eur"))


def players_high_earners_of(players: DataFrame, country: str = "France",
                            min_wage: float = 100_000) -> DataFrame:
    return high_earners(players, min_wage, country).select(
        "long_name", F.col("_wage").alias("weekly_wage_eur"))


def players_high_earner_avg_of(players: DataFrame, country: str = "France",
                               min_wage: float = 100_000) -> DataFrame:
    return high_earners(players, min_wage, country).agg(F.avg("_wage").alias("top_avg_weekly_wage_eur"))


# Careers -------------------------------------------------------------------------------

def player_career_summary(players: DataFrame) -> DataFrame:
    """One row per player across editions. Copies share (sofifa_id, edition)
    and all values, so counting distinct editions and taking values by
    edition make an explicit dedup unnecessary. The edition set of a player
    is bounded by the number of editions, so collecting it keeps the whole
    summary to one shuffle (a distinct count would add a second)."""
    return players.groupBy("sofifa_id").agg(
        F.size(F.collect_set("edition")).cast("bigint").alias("editions"),
        F.min("edition").alias("first_edition"),
        F.max("edition").alias("last_edition"),
        F.min_by("overall", "edition").alias("overall_first"),
        F.max_by("overall", "edition").alias("overall_last"),
        F.max("overall").alias("best_overall"),
        F.max_by("nationality_name", "edition").alias("nationality_name"),
        F.max_by("club_name", "edition").alias("club_name"))


def player_club_changes(players: DataFrame) -> DataFrame:
    """Each change of club between consecutive editions a player appears in
    (NULL is a value: no club to a club is a change). Rows are shuffled once
    by player; the dedup and the window both reuse that partitioning, and a
    player has at most one row per edition."""
    per_player = (players.select("sofifa_id", "edition", "club_name")
                  .repartition("sofifa_id")
                  .dropDuplicates(["sofifa_id", "edition"]))
    nxt = Window.partitionBy("sofifa_id").orderBy("edition")
    moves = per_player.select(
        "sofifa_id", F.col("edition").alias("from_edition"),
        F.lead("edition").over(nxt).alias("to_edition"),
        F.col("club_name").alias("from_club"), F.lead("club_name").over(nxt).alias("to_club"))
    return moves.where(F.col("to_edition").isNotNull() & ~F.col("from_club").eqNullSafe(F.col("to_club")))


# Jobs over an input folder -------------------------------------------------

def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "players")


def _job(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_players(spark, tables_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the ``players`` table of ``tables_dir``."
    return run


CONVERT_SCHEMA = "short_name STRING, value_eur DOUBLE, wage_eur DOUBLE, nationality_name STRING"


def players_editions_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, store as Parquet partitioned by edition (with the per-edition
    count of unparsable money cells beside it), and return the stored table."""
    from lakelens.session import fresh_folder
    players = _players(spark, tables_dir)
    path = fresh_folder(spark, "players")
    write_editions(players_editions_load(players), f"{path}/table")
    unparsable_money(players).write.mode("overwrite").parquet(f"{path}/unparsable_money")
    return spark.read.parquet(f"{path}/table").select(*EDITION_COLUMNS)


def players_convert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write edition 22 as CSV, JSON Lines and Parquet; return the Parquet copy."""
    from lakelens.session import fresh_folder
    from lakelens.sources.files import convert, read_table_copy
    paths = convert(players_convert(_players(spark, tables_dir)), fresh_folder(spark, "convert"))
    return read_table_copy(spark, paths["parquet"], "parquet", CONVERT_SCHEMA)


players_money_validation_job = _job(players_money_validation)
players_describe_money_job = _job(players_describe_money)
players_by_foot_job = _job(players_by_foot)
players_wage_comparison_job = _job(players_wage_comparison)
players_top_overall_job = _job(players_top_overall)
players_top_wage_job = _job(players_top_wage)
players_top_value_job = _job(players_top_value)
players_top_potential_job = _job(players_top_potential)
players_evolution_job = _job(players_evolution)
players_reached_potential_job = _job(players_reached_potential)
players_near_potential_job = _job(players_near_potential)
players_per_country_job = _job(players_per_country)
players_least_countries_job = _job(players_least_countries)
players_small_countries_job = _job(players_small_countries)
players_score_by_country_job = _job(players_score_by_country)
players_score_by_large_country_job = _job(players_score_by_large_country)
players_in_large_countries_job = _job(players_in_large_countries)
players_wage_by_country_job = _job(players_wage_by_country)
players_value_by_country_job = _job(players_value_by_country)
players_best_by_country_job = _job(players_best_by_country)
players_wage_trend_job = _job(players_wage_trend)
players_total_wage_by_country_job = _job(players_total_wage_by_country)
players_club_value_job = _job(players_club_value)
players_high_earner_count_job = _job(players_high_earner_count)
players_high_earner_avg_job = _job(players_high_earner_avg)
players_high_earners_of_job = _job(players_high_earners_of)
players_high_earner_avg_of_job = _job(players_high_earner_avg_of)
player_career_summary_job = _job(player_career_summary)
player_club_changes_job = _job(player_club_changes)
country_wage_trend_job = _job(country_wage_trend)
players_wage_quantiles_job = _job(players_wage_quantiles)


# Reference SQL (DuckDB) over the input tables, stating what the queries return.

def _duck_number(cell: str) -> str:
    """DuckDB expression: trimmed decimal or scientific text -> DOUBLE, else NULL."""
    return (f"try_cast(regexp_extract({cell}, "
            r"'^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)")


_WAGE = _duck_number("wage_eur")
_VALUE = _duck_number("value_eur")
_E22 = "(SELECT * FROM players WHERE edition = 22)"

PLAYERS_BY_FOOT_SQL = f"SELECT preferred_foot, count(*) AS count FROM {_E22} GROUP BY 1"

PLAYERS_WAGE_COMPARISON_SQL = f"""
SELECT edition, avg({_WAGE}) AS avg_wage_eur FROM players WHERE edition IN (15, 22) GROUP BY 1
"""

PLAYERS_WAGE_TREND_SQL = f"SELECT edition, avg({_WAGE}) AS avg_wage FROM players GROUP BY 1"

COUNTRY_WAGE_TREND_SQL = f"""
SELECT edition, nationality_name, count(*) AS players, avg({_WAGE}) AS avg_wage FROM players GROUP BY 1, 2
"""

_TOP_COLUMNS = f"short_name, overall, potential, {_VALUE} AS value_eur, {_WAGE} AS wage_eur"

PLAYERS_TOP_OVERALL_SQL = f"SELECT {_TOP_COLUMNS} FROM {_E22} ORDER BY overall DESC, sofifa_id LIMIT 20"
PLAYERS_TOP_WAGE_SQL = f"SELECT {_TOP_COLUMNS} FROM {_E22} ORDER BY {_WAGE} DESC NULLS LAST, sofifa_id LIMIT 20"
PLAYERS_TOP_VALUE_SQL = f"SELECT {_TOP_COLUMNS} FROM {_E22} ORDER BY {_VALUE} DESC NULLS LAST, sofifa_id LIMIT 20"
PLAYERS_TOP_POTENTIAL_SQL = """
SELECT short_name, overall, potential FROM players WHERE edition = 15
ORDER BY potential DESC, sofifa_id LIMIT 20
"""

_PAIRS = """pairs AS (
    SELECT a.sofifa_id, a.short_name AS short_name_15, a.overall AS overall_15, a.potential AS potential_15,
        b.short_name AS short_name_22, b.overall AS overall_22, b.potential AS potential_22,
        b.overall - a.overall AS evolution, b.overall - a.potential AS potential_vs_actual
    FROM players a JOIN players b ON a.sofifa_id = b.sofifa_id AND a.edition = 15 AND b.edition = 22)"""

PLAYERS_EVOLUTION_SQL = f"WITH {_PAIRS} SELECT * FROM pairs ORDER BY evolution DESC, sofifa_id LIMIT 20"
PLAYERS_REACHED_POTENTIAL_SQL = f"""
WITH {_PAIRS} SELECT * FROM pairs WHERE potential_vs_actual >= 0
ORDER BY potential_vs_actual DESC, sofifa_id LIMIT 20
"""
PLAYERS_NEAR_POTENTIAL_SQL = f"WITH {_PAIRS} SELECT * FROM pairs WHERE abs(potential_vs_actual) <= 1"

_COUNTS = f"counts AS (SELECT nationality_name, count(*) AS count FROM {_E22} GROUP BY 1)"
PLAYERS_PER_COUNTRY_SQL = f"""
WITH {_COUNTS} SELECT * FROM counts ORDER BY count DESC, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_LEAST_COUNTRIES_SQL = f"""
WITH {_COUNTS} SELECT * FROM counts ORDER BY count ASC, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_SMALL_COUNTRIES_SQL = f"WITH {_COUNTS} SELECT count(*) FILTER (WHERE count < 10) AS nb_countries FROM counts"

_SCORES = f"""scores AS (SELECT nationality_name, avg(overall) AS avg_score, count(*) AS count
                         FROM {_E22} GROUP BY 1)"""
PLAYERS_SCORE_BY_COUNTRY_SQL = f"""
WITH {_SCORES} SELECT * FROM scores ORDER BY avg_score DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_SCORE_BY_LARGE_COUNTRY_SQL = f"""
WITH {_SCORES} SELECT * FROM scores WHERE count > 50
ORDER BY avg_score DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_IN_LARGE_COUNTRIES_SQL = f"""
WITH {_SCORES} SELECT CAST(sum(count) AS BIGINT) AS nb_players FROM scores WHERE count > 50
"""

PLAYERS_WAGE_BY_COUNTRY_SQL = f"""
SELECT nationality_name, avg(trunc({_WAGE})) AS avg_wage, count(*) AS count FROM {_E22} GROUP BY 1
HAVING count(*) > 10 ORDER BY avg_wage DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_VALUE_BY_COUNTRY_SQL = f"""
SELECT nationality_name, avg(trunc({_VALUE})) AS avg_value, count(*) AS count FROM {_E22} GROUP BY 1
HAVING count(*) > 10 ORDER BY avg_value DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_BEST_BY_COUNTRY_SQL = f"""
SELECT nationality_name, arg_min_null(short_name, (-potential, sofifa_id)) AS country_best,
    max(potential) AS max_potential
FROM {_E22} GROUP BY 1 ORDER BY max_potential DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 10
"""
PLAYERS_TOTAL_WAGE_BY_COUNTRY_SQL = f"""
SELECT nationality_name, sum({_WAGE}) AS total_wage FROM {_E22} GROUP BY 1
ORDER BY total_wage DESC NULLS LAST, nationality_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_CLUB_VALUE_SQL = f"""
SELECT club_name, sum({_VALUE}) AS total_team_value FROM {_E22} GROUP BY 1
ORDER BY total_team_value DESC NULLS LAST, club_name ASC NULLS LAST LIMIT 20
"""
PLAYERS_HIGH_EARNER_COUNT_SQL = f"SELECT count(*) AS nb_players FROM {_E22} WHERE {_WAGE} > 100000"
PLAYERS_HIGH_EARNER_AVG_SQL = f"""
SELECT avg({_WAGE}) AS top_avg_weekly_wage_eur FROM {_E22} WHERE {_WAGE} > 100000
"""
PLAYERS_HIGH_EARNERS_OF_SQL = f"""
SELECT long_name, {_WAGE} AS weekly_wage_eur FROM {_E22}
WHERE nationality_name = 'France' AND {_WAGE} > 100000
"""
PLAYERS_HIGH_EARNER_AVG_OF_SQL = f"""
SELECT avg({_WAGE}) AS top_avg_weekly_wage_eur FROM {_E22}
WHERE nationality_name = 'France' AND {_WAGE} > 100000
"""

PLAYER_CAREER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM players)
SELECT sofifa_id, count(*) AS editions, min(edition) AS first_edition, max(edition) AS last_edition,
    arg_min_null(overall, edition) AS overall_first, arg_max_null(overall, edition) AS overall_last,
    max(overall) AS best_overall, arg_max_null(nationality_name, edition) AS nationality_name,
    (SELECT club_name FROM d d2 WHERE d2.sofifa_id = d.sofifa_id ORDER BY edition DESC LIMIT 1) AS club_name
FROM d GROUP BY sofifa_id
"""

PLAYER_CLUB_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT sofifa_id, edition, club_name FROM players),
moves AS (SELECT sofifa_id, edition AS from_edition,
                 lead(edition) OVER (PARTITION BY sofifa_id ORDER BY edition) AS to_edition,
                 club_name AS from_club,
                 lead(club_name) OVER (PARTITION BY sofifa_id ORDER BY edition) AS to_club FROM d)
SELECT * FROM moves WHERE to_edition IS NOT NULL AND from_club IS DISTINCT FROM to_club
"""

PLAYERS_EDITIONS_LOAD_SQL = f"""
SELECT sofifa_id, edition, short_name, long_name, player_positions, overall, potential,
    {_VALUE} AS value_eur, {_WAGE} AS wage_eur, age, dob, height_cm, weight_kg, club_name, league_name,
    nationality_name, preferred_foot
FROM (SELECT DISTINCT * FROM players)
"""

PLAYERS_CONVERT_SQL = f"""
SELECT short_name, {_VALUE} AS value_eur, {_WAGE} AS wage_eur, nationality_name FROM {_E22}
"""

PLAYERS_MONEY_VALIDATION_SQL = f"""
WITH cells AS (
    SELECT edition, 'value_eur' AS field, value_eur AS t FROM players
    UNION ALL SELECT edition, 'wage_eur', wage_eur FROM players),
judged AS (SELECT edition, field, t IS NULL OR regexp_full_match(t, '\\s*') AS missing,
                  {_duck_number('t')} IS NOT NULL AS number,
                  regexp_full_match(coalesce(t, ''), '\\s*[+-]?[0-9]+\\s*') AS plain FROM cells)
SELECT edition, field, count(*) AS rows,
    count(*) FILTER (WHERE missing) AS missing,
    count(*) FILTER (WHERE NOT missing AND number AND NOT plain) AS not_integer,
    count(*) FILTER (WHERE NOT missing AND NOT number) AS unparsable
FROM judged GROUP BY 1, 2
"""


# Market value model ------------------------------------------------------------------

def _value_features(rows: DataFrame) -> DataFrame:
    return rows.select(
        "sofifa_id", "edition",
        F.coalesce(F.split("player_positions", ",")[0], F.lit("NA")).alias("position"),
        F.col("overall").cast("double").alias("overall"),
        F.col("potential").cast("double").alias("potential"),
        F.coalesce(F.col("age"), F.lit(25)).cast("double").alias("age"),
        parse_number("value_eur").alias("value"))


def player_value_model(players: DataFrame, train_editions: tuple[int, int] = (FIRST, 21),
                       predict_edition: int = LATEST) -> DataFrame:
    """Learn log market value from rating, potential, age, primary position
    and edition on the training editions, and predict it for every player of
    ``predict_edition`` that has a positive value.

    A linear model on the log value with quadratic rating and age terms; Spark
    ML fits it with the normal equations in one distributed pass (a tree
    aggregate of a small matrix), so training cost grows linearly with rows.
    Values of the predicted edition are never used for training."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    distinct = players.dropDuplicates(["sofifa_id", "edition"])
    features = _value_features(distinct).withColumns({
        "overall_sq": F.col("overall") ** 2, "age_sq": F.col("age") ** 2,
        "overall_potential": F.col("overall") * F.col("potential"),
        "edition_num": F.col("edition").cast("double")})
    labelled = features.where(F.col("value") > 0).withColumn("label", F.log("value"))
    train = labelled.where(F.col("edition").between(*train_editions))
    target = labelled.where(F.col("edition") == predict_edition).drop("label")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="position", outputCol="position_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["position_ix"], outputCols=["position_vec"]),
        VectorAssembler(inputCols=["overall", "potential", "age", "overall_sq", "age_sq",
                                   "overall_potential", "edition_num", "position_vec"],
                        outputCol="features"),
        LinearRegression(solver="normal", regParam=1e-4)])
    model = pipeline.fit(train)
    return model.transform(target).select("sofifa_id", F.exp("prediction").alias("predicted_value"))


player_value_model_job = _job(player_value_model)
