"""Document quality: fixed rules, then robust outliers among documents of the same language and source.

The typical document of a group is described by the mean and covariance of the
half of its statistic vectors that lie closest together (minimum covariance
determinant, approached by concentration steps from the medians until they gain nothing more). A document far
from it by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecast.llm.expressions import let
from wagecast.session import freeze
from wagecast.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Sources with fewer documents in a language share one group. If that is smaller still, its documents are compared with
# all of their language; those of a language with fewer documents, with all there are.
LEAST_GROUP = 50
# Concentration steps go on while they shrink the covariances' log-determinants by more than this, all groups together.
LEAST_GAIN = 0.01
# Median and far tail (one in a million) of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN, CHI2_CUTOFF = 3.357, 33.38
# Least standard deviation of each statistic, so that a group in which one never varies still has a shape.
STATISTICS = {"log_words": 0.5, "word_length": 0.5, "symbol_share": 0.05, "repeat_share": 0.05}


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in ``words``."""
    window = lambda all_words: F.slice(
        F.transform(all_words, lambda w, i: F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2))),
        1, F.greatest(F.size(all_words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = lambda s: F.transform(
            F.filter(s, lambda x, k: (F.get(s, k + 1)["h"].eqNullSafe(x["h"])) | (F.get(s, k - 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"])
        # A window adds the words beyond the window before it.
        return let(F.sort_array(let(ordered, places)), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get(at, k - 1)))),
            F.lit(0), lambda total, n: total + n))

    return let(let(words, window), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) to every document.

    Words are runs of anything but ASCII white space; a NULL text has none.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def distances(points: DataFrame, group: list[str]) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance of every point from its group's typical points.

    ``points`` has the columns of STATISTICS. The distance is scaled so that its
    median is at most that of the chi-square distribution.
    """
    names = list(STATISTICS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    quartiles = points.groupBy(*group).agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"_q_{x}") for x in names])
    shape = quartiles.select(
        *group, *[F.col(f"_q_{x}")[1].alias(f"_m_{x}") for x in names],
        *[(F.pow((F.col(f"_q_{a}")[2] - F.col(f"_q_{a}")[0]) / 1.349, F.lit(2)) if a == b else F.lit(0.0)).alias(f"_c_{a}_{b}")
          for a, b in pairs])
    sizes: list[float] = []
    while True:
        shape = factored(shape)
        sizes.append(shape.agg(F.sum(reduce(add, (2 * F.log(f"_l_{i}_{i}") for i in range(len(names)))))).first()[0] or 0.0)
        # Groups are few against documents; where one holds most rows the join is split by the runtime.
        far = with_distance(points.join(shape, group)).select(*points.columns, "distance")
        middle = freeze(far.groupBy(*group).agg(F.percentile_approx("distance", 0.5, 1000).alias("_middle")))
        # The first shape comes from quartiles, without covariances, so its determinant compares with no other.
        if len(sizes) > 2 and sizes[-2] - sizes[-1] <= LEAST_GAIN:
            return far.join(middle, group).withColumn(
                "distance", F.col("distance") * CHI2_MEDIAN / F.greatest("_middle", F.lit(CHI2_MEDIAN))).drop("_middle")
        half = far.join(middle, group).where("distance <= _middle")
        shape = half.groupBy(*group).agg(*[F.avg(x).alias(f"_m_{x}") for x in names],
                                         *[F.covar_pop(a, b).alias(f"_c_{a}_{b}") for a, b in pairs])


def factored(shape: DataFrame) -> DataFrame:
    """Add the Cholesky factor (_l_*_*) of the covariance (_c_*_*), widened by the least deviations."""
    names = list(STATISTICS)
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"_c_{a}_{b}") - reduce(
                add, (F.col(f"_l_{i}_{k}") * F.col(f"_l_{j}_{k}") for k in range(j)), F.lit(0.0))
            # The widened diagonal keeps every pivot at least the square of the least deviation.
            shape = shape.withColumn(f"_l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + STATISTICS[a] ** 2)
                                     if i == j else rest / F.col(f"_l_{j}_{j}"))
    return freeze(shape)


def with_distance(points: DataFrame) -> DataFrame:
    """Add the squared length of z in L z = x - mean, for the mean (_m_*) and factor L (_l_*_*) beside each row."""
    names = list(STATISTICS)
    for i, a in enumerate(names):
        known = reduce(add, (F.col(f"_l_{i}_{k}") * F.col(f"_z_{k}") for k in range(i)), F.lit(0.0))
        points = points.withColumn(f"_z_{i}", (F.col(a) - F.col(f"_m_{a}") - known) / F.col(f"_l_{i}_{i}"))
    return points.withColumn("distance", reduce(add, (F.col(f"_z_{i}") * F.col(f"_z_{i}") for i in range(len(names)))))


def comparisons(points: DataFrame) -> DataFrame:
    """(_lang, _source, _group, _own): the groups that the documents of each source help to describe.

    ``_own`` marks the one in which they are judged themselves.
    """
    sizes = points.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_size"))
    small = F.when(F.col("_size") < LEAST_GROUP, F.col("_size")).otherwise(0)
    languages = freeze(sizes.groupBy("_lang").agg(F.sum(small).alias("_rest"), F.sum("_size").alias("_total")))
    lacking = F.col("_rest").between(1, LEAST_GROUP - 1)
    rare = languages.where(lacking & (F.col("_total") < LEAST_GROUP)).count() > 0
    named = lambda kind, *columns: F.struct(F.lit(kind).alias("kind"), *[F.col(c).alias(c[1:]) for c in columns])
    language = F.struct(F.lit("language").alias("kind"), F.col("_lang").alias("lang"), F.lit("").alias("source"))
    own = (F.when(F.col("_size") >= LEAST_GROUP, named("source", "_lang", "_source"))
           .when(F.col("_rest") >= LEAST_GROUP, language.withField("kind", F.lit("small sources")))
           .when(F.col("_total") >= LEAST_GROUP, language)
           .otherwise(language.withField("kind", F.lit("all")).withField("lang", F.lit(""))))
    helped = F.array_compact(F.array(
        F.col("_own_group"), F.when(lacking & (F.col("_total") >= LEAST_GROUP), language),
        F.when(F.lit(rare), language.withField("kind", F.lit("all")).withField("lang", F.lit("")))))
    return (sizes.join(languages, "_lang").withColumn("_own_group", own)
            .select("_lang", "_source", "_own_group", F.explode(F.array_distinct(helped)).alias("_group"))
            .select("_lang", "_source", "_group", (F.col("_group") == F.col("_own_group")).alias("_own")))


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics, base_failed, distance, kept) of every document.

    ``kept`` is false if a base rule fails or the distance is beyond the cutoff.
    Documents without language or source count as one language or source; repeated rows
    count and are judged each. Documents that fail a base rule don't shape their
    group; an empty table gives an empty result.
    """
    counted = with_statistics(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("_lang"),
                                          F.coalesce("source", F.lit("")).alias("_source"))).drop("text")
    words = F.greatest("n_words", F.lit(1))
    points = freeze(counted.withColumns({
        "base_failed": base_failed(), "log_words": F.log(words), "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words, "repeat_share": F.col("n_repeat_words") / words}))
    shaping = points.where("not base_failed")
    compared = distances(shaping.join(comparisons(shaping), ["_lang", "_source"]), ["_group"])
    judged = compared.where("_own").drop("_group", "_own")
    whole = judged.unionByName(points.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return whole.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_CUTOFF))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"])
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
