"""Jobs that review the detectors and their input: what to trust, what to look at, what has changed."""

from __future__ import annotations

from itertools import combinations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import clean, trimmed
from ..functions.panel import numeric_columns, string_columns
from ..operators import amortization as am
from ..operators import calibration as cal
from ..operators.cleaning import MISSING, categorical_clean
from ..operators.metrics import comparable, ranking_metrics
from ..operators.ordering import cumulative_counts, fill_with_group_median
from ..operators.scaling import ScalingState
from ..session import materialize
from ..sources.loans import DETECTORS, loans, read_split, read_table, train_schema
from .features import AMORT_WEIGHTS
from .scores import Calibration, _wide, calibrated_wide, candidate_rows, fusion_candidates, invcov_weights, score_long, to_long

ASCII_LOWER, ASCII_UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MONTHS = range(14)


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``attribute, segment, detector, loans, positives, auprc, auroc``: where each detector works.

    A segment is a category of valid loans, such as a state or a servicer, whatever the
    case and outer white space of its name; codes for 'not available' count as missing.
    """
    columns = string_columns(read_table(spark, data_dir, "loans_valid").schema)
    valid = loans(spark, data_dir, ("valid",), columns)
    names = [F.translate(trimmed(categorical_clean(c)), ASCII_LOWER, ASCII_UPPER) for c in columns]
    segments = valid.select("id", F.inline(F.array(*(F.struct(F.lit(c).alias("attribute"), F.when(x != "", x).otherwise(F.lit(MISSING)).alias("segment"))
                                                     for c, x in zip(columns, names, strict=True)))))
    segments = segments.withColumn("segment", F.coalesce("segment", F.lit(MISSING)))
    scores = fill_with_group_median(score_long(spark, data_dir).where("split = 'valid'"), ["detector"], "score", default=0.0)
    found = ranking_metrics(segments.join(scores.select("id", "target", "detector", "score"), "id"), ["attribute", "segment", "detector"])
    return found.select("attribute", "segment", "detector", (F.col("positives") + F.col("negatives")).alias("loans"), "positives", "auprc", "auroc")


def input_drift(spark: SparkSession, data_dir: str, floor: float = 1e-4) -> DataFrame:
    """``column, psi, missing_train, missing_test, rank``: population stability index of every input column.

    Numeric columns are binned by the exact tenths of their train values, text columns by
    value, and missing values have a bin of their own. The most changed column comes first.
    """
    schema = train_schema(spark, data_dir)
    numeric, texts = numeric_columns(schema), string_columns(schema)
    train = read_split(spark, data_dir, "train")
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), clean(c).alias("value")) for c in numeric)))
    counts = cumulative_counts(train.select(cells), ["column"], "value", {"n": F.lit(1)})
    tenth = F.explode(F.sequence(F.lit(1), F.lit(9))).alias("k")
    reached = counts.select("column", "value", "n", "below_n", "total_n", tenth).where("10 * below_n < k * total_n and 10 * (below_n + n) >= k * total_n")
    cuts = {r.column: sorted(r.cuts) for r in reached.groupBy("column").agg(F.collect_set("value").alias("cuts")).collect()}

    def bins(c: str):
        above = sum((F.when(clean(c) > F.lit(x), 1).otherwise(0) for x in cuts.get(c, [])), F.lit(0))
        return F.when(clean(c).isNotNull(), above.cast("string"))

    both = loans(spark, data_dir, ("train", "test"), [*numeric, *texts])
    rows = both.select("split", F.inline(F.array(*(F.struct(F.lit(c).alias("column"), (bins(c) if c in numeric else F.col(c)).alias("bin")) for c in [*numeric, *texts]))))
    held = rows.groupBy("column", "bin").agg(*(F.count(F.when(F.col("split") == s, 1)).alias(s) for s in ("train", "test")))
    sizes = {r["split"]: r["count"] for r in both.groupBy("split").count().collect()}
    share = {s: F.col(s) / F.lit(sizes.get(s, 1)) for s in ("train", "test")}
    p, q = (F.greatest(share[s], F.lit(floor)) for s in ("train", "test"))
    missing = [(100 * F.sum(F.when(F.col("bin").isNull(), share[s]).otherwise(0.0))).alias(f"missing_{s}") for s in ("train", "test")]
    found = held.groupBy("column").agg(F.sum((q - p) * F.log(q / p)).alias("psi"), *missing)
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.round("psi", 9)), "column")).cast("int")).select("column", "psi", "missing_train", "missing_test", "rank")


def report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, split, month, rule, difference``: monthly reports that are missing or contradict themselves."""
    df = loans(spark, data_dir)
    measures = ("current_actual_upb", "current_interest_rate", "current_non_interest_bearing_upb", "estimated_ltv", "interest_bearing_upb",
                "loan_age", "monthly_reporting_period", "remaining_months_to_legal_maturity")
    value = {(m, x): clean(f"m{m}_{x}") for m in MONTHS for x in measures}
    reported = df.select("*", *(F.coalesce(*(value[m, x] for x in measures)).isNotNull().alias(f"_r{m}") for m in MONTHS),
                         F.coalesce(*(value[m, "current_actual_upb"] for m in reversed(MONTHS))).alias("_last"))
    some = lambda months: F.greatest(F.lit(False), F.lit(False), *(F.col(f"_r{m}") for m in months))
    month_number = lambda period: 12 * F.floor(period / 100) + period % 100
    rules = []
    for m in MONTHS:
        now = {x: value[m, x] for x in measures}
        balance = now["interest_bearing_upb"] + now["current_non_interest_bearing_upb"] - now["current_actual_upb"]
        term = now["loan_age"] + now["remaining_months_to_legal_maturity"] - clean("original_loan_term")
        period = month_number(now["monthly_reporting_period"]) - month_number(clean("first_payment_date")) - now["loan_age"]
        none, absent = F.lit(None).cast("double"), ~F.col(f"_r{m}")
        later = some(range(m + 1, 14))
        for rule, broken, difference in (("missing", absent & some(range(m)) & later, none), ("overdue", absent & ~later & ~(F.col("_last").eqNullSafe(0.0)), none),
                                         ("balance", F.abs(balance) > 0.005, balance), ("term", term != 0, term), ("period", period != 0, period)):
            rules.append(F.struct(F.lit(m).alias("month"), F.when(broken, F.lit(rule)).alias("rule"), difference.cast("double").alias("difference")))
    return reported.select("id", "split", F.inline(F.array(*rules))).where("rule is not null")


def vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vintage, age, months, scheduled, missed, shortfall, share70``: repayment by origination quarter and loan age."""
    first = F.col("first_payment_date")
    month = first % 100
    quarter = F.when(month.between(1, 12), F.concat(F.floor(first / 100).cast("string"), F.lit("Q"), F.ceil(month / 3).cast("string")))
    df = loans(spark, data_dir).withColumn("vintage", quarter)
    ages = [f"m{t}_loan_age" for t in MONTHS]
    monthly, months = am.monthly_shortfall(df.select("*", *(clean(c).alias(f"_age{t}") for t, c in enumerate(ages))), ["vintage", *(f"_age{t}" for t in MONTHS)])
    rows = F.inline(F.array(*(F.struct(F.col(f"_age{t}").alias("age"), F.col(f"_e{t}").alias("e"), F.col(f"_o{t}").alias("o"), F.col(f"_s{t}").alias("s")) for t in months)))
    counted = monthly.where("_ok").select("vintage", rows).where("s is not null and age is not null")
    sums = counted.groupBy("vintage", "age").agg(F.count("*").alias("months"), F.sum("e").alias("scheduled"), F.sum(F.greatest(F.col("e") - F.col("o"), F.lit(0.0))).alias("missed"),
                                                 F.avg((F.col("s") > 0.7).cast("double")).alias("share70"))
    return sums.select("vintage", "age", "months", "scheduled", "missed", F.when(F.col("scheduled") != 0, F.col("missed") / F.col("scheduled")).alias("shortfall"), "share70")


def early_warning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``h, auprc, auroc, auprc_share``: quality of the anchor score on valid when only months up to h are known."""
    monthly, months = am.monthly_shortfall(loans(spark, data_dir, ("train", "valid")), ("id", "split", "target"))
    signals = {h: [f"{c}_{h}" for c in am.SHORTFALL_COLUMNS] for h in months}
    monthly = materialize(monthly)
    table = materialize(monthly.select("split", "target", *(x.alias(n) for h in months for x, n in zip(am.shortfall_signals([t for t in months if t <= h]), signals[h], strict=True))))
    state = ScalingState.fit(table.where("split = 'train'"), [c for h in months for c in signals[h]], sentinels={})
    scores = [F.struct(F.lit(h).alias("h"), F.round(sum((w * state.scaled(c) for w, c in zip(AMORT_WEIGHTS, signals[h], strict=True)), F.lit(0.0)), 9).alias("score")) for h in months]
    found = ranking_metrics(table.where("split = 'valid'").select("target", F.inline(F.array(*scores))), ["h"])
    whole = F.max(F.when(F.col("h") == max(months), F.col("auprc"))).over(Window.partitionBy(F.lit(0)))  # 13 rows
    return found.select("h", "auprc", "auroc", F.when(whole != 0, F.col("auprc") / whole).alias("auprc_share"))


def detector_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """``detector, alone, without, contribution``: what each detector adds to the mean of the calibrated scores.

    The contribution is the mean gain in average precision when the detector joins, over
    all orders in which they can join (its Shapley value).
    """
    valid = calibrated_wide(spark, data_dir).where("split = 'valid'")
    teams = [team for n in range(1, len(DETECTORS) + 1) for team in combinations(DETECTORS, n)]
    means = [F.struct(F.lit(k).alias("team"), F.round(sum((F.col(d) for d in team), F.lit(0.0)) / len(team), 9).alias("score")) for k, team in enumerate(teams)]
    found = ranking_metrics(valid.select("target", F.inline(F.array(*means))), ["team"]).collect()
    schema = "detector string, alone double, without double, contribution double"
    if not found or not found[0].positives:
        return spark.createDataFrame([(d, None, None, None) for d in DETECTORS], schema)
    value = {frozenset(teams[r.team]): r.auprc for r in found} | {frozenset(): found[0].positives / (found[0].positives + found[0].negatives)}
    rows, n = [], len(DETECTORS)
    for d in DETECTORS:
        others = [x for x in DETECTORS if x != d]
        gain = sum(factorial(k) * factorial(n - 1 - k) / factorial(n) * (value[frozenset((*team, d))] - value[frozenset(team)]) for k in range(n) for team in combinations(others, k))
        rows.append((d, value[frozenset([d])], value[frozenset(others)], gain))
    return spark.createDataFrame(rows, schema)


def alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, anomaly_score, threshold, rank, reason, reason_p``: test loans to review, most anomalous first.

    The score is that of the best fusion on valid, the threshold the one with the best F1
    there. The reason is the detector that finds the loan most unusual by a score of its own.
    """
    c = Calibration(score_long(spark, data_dir))
    wide = materialize(_wide(c.calibrated(), "p"))
    cands = fusion_candidates(invcov_weights(wide))
    ranked = ranking_metrics(wide.where("split = 'valid'").select("target", candidate_rows(cands)), ["position"])
    best = ranked.agg(F.max_by("position", F.struct(comparable("auprc"), -F.col("position")))).first()[0]
    score = cands[best - 1][1] if best else F.lit(None).cast("double")
    chosen = wide.where("split <> 'train'").select("id", "split", "target", F.round(score, 9).alias("score"))
    cut = ranking_metrics(chosen.where("split = 'valid'"), []).first()
    threshold = F.lit(cut.threshold if cut else None).cast("double")
    order = F.array_position(F.array(*map(F.lit, DETECTORS)), F.col("detector"))
    own = c.ranked.where("split = 'test' and not filled").select("id", "detector")
    reasons = (to_long(wide.where("split = 'test'")).join(own, ["id", "detector"]).withColumn("p", F.round("score", 9))
               .groupBy("id").agg(F.max_by(F.struct("detector", "score"), F.struct("p", -order)).alias("r")))
    listed = chosen.where(F.col("split") == "test").where(F.col("score") >= threshold).join(reasons, "id", "left")
    # The list is what people can review; its order is a report's.
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "id")).cast("int")
    return listed.select("id", F.col("score").alias("anomaly_score"), threshold.alias("threshold"), rank.alias("rank"), F.col("r.detector").alias("reason"), F.col("r.score").alias("reason_p"))


def fusion_holdout(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """``fold, loans, positives, candidate, auprc_in, auprc_out, auroc_out, anchor_out``.

    Calibration and fusion are chosen again without the labels of each fold of valid loans
    and measured on that fold, since precision on the labels of a choice is too good.
    """
    c = Calibration(score_long(spark, data_dir))
    cands = fusion_candidates(invcov_weights(_wide(c.ranked.where("split = 'train'"), "ecdf")))
    fold = F.pmod("id", F.lit(folds)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold")
    valid = materialize(cal.calibrated(c.probs("valid")).withColumn("own", fold))
    outside = valid.select("*", every).where("fold <> own")
    best = cal.best_grid_points(outside, ["fold"]).join(c.train_has, "detector")
    choice = materialize(best.select("fold", "detector", F.when(F.col("has_value"), F.col("b.q")).alias("cq"), F.col("b.gamma").alias("gamma")))
    p = F.when(F.col("cq").isNull(), F.col("rank01")).otherwise(F.pow("p", F.col("gamma")))
    first = min(cal.Q_GRID)
    calibrated = valid.join(F.broadcast(choice), "detector").where(F.col("q") == F.coalesce("cq", F.lit(first))).select("fold", "own", "id", "target", "detector", p.alias("p"))
    wide = calibrated.groupBy("fold", "own", "id", "target").pivot("detector", list(DETECTORS)).agg(F.first("p"))
    scored = materialize(wide.select("fold", "own", "target", candidate_rows(cands)).withColumn("inside", F.col("fold") == F.col("own")))
    m = materialize(ranking_metrics(scored, ["fold", "inside", "candidate", "position"]))
    chosen = m.where("not inside and positives > 0").groupBy("fold").agg(F.max_by(F.struct("candidate", "auprc"), F.struct(comparable("auprc"), -F.col("position"))).alias("b"))
    chosen = chosen.select("fold", F.col("b.candidate").alias("candidate"), F.col("b.auprc").alias("auprc_in"))
    sizes = valid.select("own", "id", "target").distinct().groupBy(F.col("own").alias("fold")).agg(F.count("*").alias("loans"), F.count(F.when(F.col("target") == 1, 1)).alias("positives"))
    held = m.where("inside").select("fold", "candidate", F.col("auprc").alias("auprc_out"), F.col("auroc").alias("auroc_out"))
    anchor = held.where("candidate = 'amort_only'").select("fold", F.col("auprc_out").alias("anchor"))
    return (sizes.join(chosen, "fold", "left").join(held, ["fold", "candidate"], "left").join(anchor, "fold", "left")
            .select("fold", "loans", "positives", "candidate", "auprc_in", "auprc_out", "auroc_out", F.when(F.col("candidate").isNotNull(), F.col("anchor")).alias("anchor_out")))
