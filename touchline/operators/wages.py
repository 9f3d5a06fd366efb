"""Wage model: training set, log-linear regression, evaluation, scoring,
run summaries and multiplier calibration.

The model is ``ln(weekly wage) = a + b * ln(market value) + c[position group]``
fitted with ``pyspark.ml`` least squares.  Scoring uses the fitted
coefficients as a native expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.defaults import DEFAULT_WAGE_MULTIPLIER
from touchline.functions.common import latest, norm, round_half_up

# Valuation-feed and wage-feed position labels onto the model's groups;
# anything else, NULL included, is MID.
POSITION_GROUPS = {
    "Portero": "GK", "GK": "GK",
    "Defensa central": "DEF", "Lateral derecho": "DEF", "Lateral izquierdo": "DEF", "D": "DEF", "DEF": "DEF",
    "Extremo derecho": "ATT", "Extremo izquierdo": "ATT", "Delantero centro": "ATT",
    "F": "ATT", "FWD": "ATT", "ATT": "ATT",
}

HOLDOUT_PERCENT = 20

# Tournaments whose wages the model is trained on; their multiplier is 1.0.
FULL_WAGE_TOURNAMENTS = ["17", "8", "35", "23", "34"]


def position_group(position: Column) -> Column:
    """One position map covering both feeds' labels."""
    mapping = F.create_map(*[F.lit(x) for kv in POSITION_GROUPS.items() for x in kv])
    return F.coalesce(F.element_at(mapping, position), F.lit("MID"))


def wage_training_set(wages: DataFrame, valuations: DataFrame) -> DataFrame:
    """Distinct (ln weekly wage, ln value, position group) of reported wages
    matched to positive valuations by normalised name and club."""
    w = wages.filter((F.col("wage_eur_weekly") > 0) & F.col("position_group").isNotNull()).select(
        norm("player_name").alias("_n"), norm("club_name").alias("_c"), "wage_eur_weekly", "position_group"
    )
    v = valuations.filter(F.col("market_value_eur") > 0).withColumns({"_vn": norm("name"), "_vc": norm("club_name")})
    v = latest(v.select("_vn", "_vc", "ingested_date", "market_value_eur"), ["_vn", "_vc"],
               [("ingested_date", "desc"), ("market_value_eur", "desc")])
    j = w.join(v, (w["_n"] == v["_vn"]) & (w["_c"] == v["_vc"]))
    return j.select(
        F.ln("wage_eur_weekly").alias("ln_wage"),
        F.ln(F.col("market_value_eur").cast("double")).alias("ln_value"),
        "position_group",
    ).distinct()


def split_training_set(training: DataFrame, holdout_percent: int = HOLDOUT_PERCENT, seed: int = 7) -> DataFrame:
    """Tag each row ``train`` or ``holdout`` by a seeded hash of the row.

    A hash split is reproducible when a task is recomputed after an executor
    loss, unlike a random draw over an unordered input.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "ln_wage", "ln_value", "position_group"), F.lit(100))
    return training.withColumn("split", F.when(bucket < holdout_percent, "holdout").otherwise("train"))


@dataclass
class WageModel:
    """A fitted pipeline and its coefficients by term."""

    pipeline: PipelineModel
    intercept: float
    slope: float
    group_effects: dict[str, float]
    reference_group: str

    def effect(self, group: Column) -> Column:
        mapping = F.create_map(*[x for g, c in self.group_effects.items() for x in (F.lit(g), F.lit(float(c)))]) \
            if self.group_effects else None
        if mapping is None:
            return F.lit(0.0)
        known = list(self.group_effects) + [self.reference_group]
        # A group unseen in training scores as MID.
        g = F.when(group.isin(known), group).otherwise(F.lit("MID"))
        return F.coalesce(F.element_at(mapping, g), F.lit(0.0))

    def predict(self, ln_value: Column, group: Column) -> Column:
        return F.lit(self.intercept) + F.lit(self.slope) * ln_value + self.effect(group)


def fit_wage_model(training: DataFrame) -> WageModel:
    """Least squares of ln wage on ln value and position group (one-hot, last
    group alphabetically as reference), with no penalty."""
    train = training.filter(F.col("split") == "train") if "split" in training.columns else training
    # Training rows always carry a group, so no slot is kept for unseen ones:
    # that slot would make the groups collinear with the intercept.  Unseen
    # groups are handled at scoring time by ``WageModel.effect``.
    indexer = StringIndexer(inputCol="position_group", outputCol="_pg_idx", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCol="_pg_idx", outputCol="_pg_vec", dropLast=True)
    assembler = VectorAssembler(inputCols=["ln_value", "_pg_vec"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="ln_wage", solver="normal", regParam=0.0, maxIter=50)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    labels = list(model.stages[0].labels)
    coef = model.stages[-1].coefficients.toArray().tolist()
    slope = coef[0]
    effects = {labels[i]: coef[1 + i] for i in range(len(labels) - 1)}
    return WageModel(model, float(model.stages[-1].intercept), float(slope), effects, labels[-1])


def coefficients(model: WageModel, spark) -> DataFrame:
    """One row per term: intercept, ln_value and each non-reference group."""
    rows = [("intercept", model.intercept), ("ln_value", model.slope)]
    rows += [(f"position_group={g}", float(c)) for g, c in sorted(model.group_effects.items())]
    return spark.createDataFrame(rows, "term string, estimate double")


def evaluate_wage_model(model: WageModel, training: DataFrame) -> DataFrame:
    """R squared, MSE and MAE on the log scale over the holdout rows."""
    hold = training.filter(F.col("split") == "holdout") if "split" in training.columns else training
    e = F.col("ln_wage") - model.predict(F.col("ln_value"), F.col("position_group"))
    scored = hold.select(F.col("ln_wage"), e.alias("e"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("e") * F.col("e")).alias("mse"), F.avg(F.abs("e")).alias("mae"),
        F.sum(F.col("e") * F.col("e")).alias("_sse"), F.var_pop("ln_wage").alias("_var"),
    )
    return agg.select(
        "rows",
        (F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"),
        "mse", "mae",
    )


def current_valuations(valuations: DataFrame) -> DataFrame:
    """Positive valuations cut to one row per player: newest date, then season,
    then ingest time."""
    return latest(
        valuations.filter(F.col("market_value_eur") > 0), ["player_id"],
        [("ingested_date", "desc"), ("season_id", "desc"), ("ingested_at", "desc")],
    )


def predict_wages(model: WageModel, valuations: DataFrame, leagues: DataFrame, as_of: str) -> DataFrame:
    """Score every current positive valuation; apply the league multiplier
    (0.30 by default) and round weekly and annual estimates from the
    unrounded raw prediction."""
    cur = current_valuations(valuations)
    m = leagues.select(F.col("league_name").alias("_m_league"), F.col("wage_multiplier").alias("_m")).dropDuplicates(["_m_league"])
    j = cur.join(m, cur["league_name"] == m["_m_league"], "left")
    raw = F.exp(model.predict(F.ln(F.col("market_value_eur").cast("double")), position_group(F.col("position"))))
    mult = F.coalesce(F.col("_m"), F.lit(DEFAULT_WAGE_MULTIPLIER))
    scored = j.select(
        F.col("name").alias("player_name"), "club_name", "league_name", F.col("position").alias("tm_position"),
        "market_value_eur", raw.alias("_raw"), mult.alias("league_multiplier"),
    )
    return scored.select(
        "player_name", "club_name", "league_name", "tm_position", "market_value_eur",
        round_half_up("_raw", 0).alias("raw_predicted_wage_eur_weekly"),
        "league_multiplier",
        round_half_up(F.col("_raw") * F.col("league_multiplier"), 0).alias("predicted_wage_eur_weekly"),
        round_half_up(F.col("_raw") * F.col("league_multiplier") * F.lit(52.0), 0).alias("predicted_wage_eur_annual"),
        F.to_date(F.lit(as_of)).alias("prediction_date"),
    )


def prediction_summary(estimates: DataFrame, run_date: str | Column) -> DataFrame:
    """For one run date: rows, rows with a multiplier below one and the mean
    weekly estimate (whole euros)."""
    d = F.to_date(F.lit(run_date)) if isinstance(run_date, str) else run_date
    return estimates.filter(F.col("prediction_date") == d).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("league_multiplier") < 1).alias("discounted"),
        round_half_up(F.avg("predicted_wage_eur_weekly"), 0).alias("avg_weekly"),
    ).select(d.alias("prediction_date"), "rows", "discounted", "avg_weekly")


def calibrate_multipliers(estimates: DataFrame, targets: DataFrame, leagues: DataFrame, run_date: str) -> DataFrame:
    """Per league with a target and estimates on ``run_date``: target annual
    wage / mean(raw weekly x 52), 2 dp; the five top leagues stay at 1.0."""
    d = F.to_date(F.lit(run_date))
    mean_raw = estimates.filter(F.col("prediction_date") == d).groupBy("league_name").agg(
        F.avg(F.col("raw_predicted_wage_eur_weekly") * F.lit(52.0)).alias("_mean")
    )
    t = targets.select(F.col("league_name").alias("_t_league"), "target_annual_eur")
    top = (
        leagues.filter(F.col("tournament_id").isin(FULL_WAGE_TOURNAMENTS))
        .select(F.col("league_name").alias("_top")).distinct()
    )
    j = mean_raw.join(t, mean_raw["league_name"] == t["_t_league"]).join(top, F.col("league_name") == F.col("_top"), "left")
    ratio = round_half_up(F.col("target_annual_eur") / F.col("_mean"), 2)
    return j.select("league_name", F.when(F.col("_top").isNotNull(), F.lit(1.0)).otherwise(ratio).alias("multiplier"))


def wage_estimate_history(estimates: DataFrame, player: str, club: str) -> DataFrame:
    """One player's estimates over time, matched on lower-cased name and club
    without trimming."""
    return estimates.filter(
        (F.lower("player_name") == player.lower()) & (F.lower("club_name") == club.lower())
    ).orderBy("prediction_date")
