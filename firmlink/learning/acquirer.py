"""Acquirer prediction, based on the tendency of staff to move between a company and its buyer."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.analysis.careers import get_job_changes
from firmlink.operators.joins import skew_join
from firmlink.operators.ordered import top_per_group
from firmlink.operators.rows import fan_out, union_all
from firmlink.scratch import materialize, snapshot

_FEATURES = {
    "log_left_for": "log1p(left_for)",
    "log_came_from": "log1p(came_from)",
    "share_left_for": "left_for / (company_moves + 1)",
    "share_came_from": "came_from / (company_moves + 1)",
    "log_company_moves": "log1p(company_moves)",
    "log_buyer_moves": "log1p(buyer_moves)",
    "log_other_purchases": "log1p(purchases - bought)",
    "buyer_is_its_subsidiary": "double(sold)",
}
_COUNT_COLUMNS = ("left_for", "came_from", "bought", "sold")
# Fall back to ranking by job changes when training data lacks positive or negative examples.
_DEFAULT_WEIGHTS = {
    "share_left_for": 2.0,
    "share_came_from": 1.0,
    "log_other_purchases": 0.01,
}


def predict_acquirer(
    targets: DataFrame,
    deals: DataFrame,
    company_ids: DataFrame,
    stints: DataFrame,
    count: int = 5,
) -> DataFrame:
    """(acquired_company_id, rank_no, parent_company_id): the likeliest buyers of each target.

    `targets` is one column of company ids and `deals` are the known (parent, acquired) pairs. A
    logistic regression, trained on the companies bought in those deals, ranks every organization
    that exchanged staff with a target together with the most frequent buyers.
    """
    deals = materialize(deals.toDF("buyer", "company").where("buyer != company"))
    companies = (
        targets.toDF("company")
        .selectExpr("company", "true AS is_target")
        .union(deals.selectExpr("company", "false"))
        .groupBy("company")
        .agg(
            F.expr("bool_or(is_target) AS is_target"),
            F.expr("bool_or(NOT is_target) AS is_example"),
        )
    )
    candidates = snapshot(
        _build_candidate_features(
            companies, deals, company_ids.toDF("buyer"), stints, count
        ),
        positive=F.expr("count_if(bought = 1)"),
        negative=F.expr("count_if(is_example AND bought = 0)"),
    )
    weights = _DEFAULT_WEIGHTS
    if all(candidates.totals.values()):
        weights = _fit_weights(candidates.rows.where("is_example"))

    score = sum(F.col(name) * weight for name, weight in weights.items())
    scored = candidates.rows.where("is_target").withColumn("score", score)
    return top_per_group(
        scored, "company", [F.desc("score"), "buyer"], count
    ).selectExpr(
        "company AS acquired_company_id", "rank_no", "buyer AS parent_company_id"
    )


def _build_candidate_features(
    companies: DataFrame,
    deals: DataFrame,
    buyers: DataFrame,
    stints: DataFrame,
    count: int,
) -> DataFrame:
    """Build one feature row per company and candidate buyer, with `bought` as the label."""
    purchase_counts = deals.groupBy("buyer").agg(F.count("*").alias("purchases"))
    buyers = materialize(
        buyers.join(purchase_counts, "buyer", "left").fillna(0, "purchases")
    )
    # Take one extra candidate because a company cannot be its own buyer.
    top_buyers = [
        row.buyer
        for row in buyers.orderBy(F.desc("purchases"), "buyer").take(count + 1)
    ]
    fallback = F.explode(
        F.array(*(F.lit(buyer) for buyer in top_buyers)).cast("array<bigint>")
    )

    def symmetrize(
        df: DataFrame, src: str, dst: str, forward_col: str, reverse_col: str
    ) -> DataFrame:
        return df.select(
            fan_out(
                {
                    "company": src,
                    "buyer": dst,
                    forward_col: F.lit(1),
                    reverse_col: F.lit(0),
                },
                {
                    "company": dst,
                    "buyer": src,
                    forward_col: F.lit(0),
                    reverse_col: F.lit(1),
                },
            )
        )

    pair_dfs = [
        symmetrize(
            get_job_changes(stints),
            "from_company_id",
            "to_company_id",
            "left_for",
            "came_from",
        ),
        symmetrize(deals, "company", "buyer", "bought", "sold"),
        companies.select("company", fallback.alias("buyer")),
    ]
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS
    )
    pairs = materialize(union_all(pair_dfs).groupBy("company", "buyer").agg(*sum_exprs))
    move_counts = pairs.groupBy("company").agg(
        F.expr("sum(left_for + came_from) AS company_moves")
    )

    candidates = skew_join(
        pairs.where("company != buyer"),
        companies.join(move_counts, "company"),
        "company",
    )
    buyer_stats = buyers.join(move_counts.toDF("buyer", "buyer_moves"), "buyer", "left")
    candidates = skew_join(candidates, buyer_stats.fillna(0, "buyer_moves"), "buyer")
    return candidates.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )


def _fit_weights(train_df: DataFrame) -> dict[str, float]:
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(train_df)
    regression = LogisticRegression(
        labelCol="bought", regParam=0.001, maxIter=20, tol=1e-4
    )
    model = regression.fit(assembled)
    return dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
