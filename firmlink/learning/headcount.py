"""Headcount imputation based on each company's employee counts in the graph."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.graph import Graph
from firmlink.scratch import snapshot

_FEATURES = {
    "log_people": "log1p(people)",
    "log_people_squared": "pow(log1p(people), 2)",
    "log_current_people": "log1p(current_people)",
    "has_people": "double(people > 0)",
}


def impute_headcount(graph: Graph, held_out: Column | None = None) -> DataFrame:
    """Return (company_id, split_name, headcount, predicted_headcount) for every organization.

    The split is 'missing' for null or negative headcounts, 'test' where `held_out` is true, and
    'train' otherwise. The model is fit on the 'train' split only. It regresses on log headcount
    because company sizes span many orders of magnitude.
    """
    staff_counts = graph.all_jobs.groupBy("company_id").agg(
        F.count("*").alias("people"), F.count_if("is_current").alias("current_people")
    )
    split = F.when(F.expr("headcount IS NULL OR headcount < 0"), "missing")
    if held_out is not None:
        split = split.when(held_out, "test")
    companies = snapshot(
        graph.organizations.select("company_id", "headcount")
        .join(staff_counts, "company_id", "left")
        .fillna(0, staff_counts.columns[1:])
        .withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
        .withColumn("split_name", split.otherwise("train")),
        examples=F.expr("count_if(split_name = 'train')"),
    )

    scored = companies.rows.withColumn("prediction", F.col("log_current_people"))
    if companies.totals["examples"]:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        assembled = assembler.transform(companies.rows)
        train_df = assembled.where("split_name = 'train'").withColumn(
            "label", F.log1p("headcount")
        )
        model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        scored = model.transform(assembled)
    # Clip the log prediction: headcounts are 64-bit integers, so their logarithm is below 44.
    predicted = F.expr(
        "expm1(least(greatest(prediction, 0), 44)) AS predicted_headcount"
    )
    return scored.select("company_id", "split_name", "headcount", predicted)
