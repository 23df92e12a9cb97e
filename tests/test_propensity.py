"""The propensity model on made-up rows with a planted signal, and the training-set rules."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.schemas import GOLD_COLUMNS

GOLD_DDL = ("user_id string, event_type string, device string, os string, traffic_source string, age int, "
            "gender string, monthly_income_k decimal(18,2), region string, click_seconds int, support_chats int, "
            "active_coupons int, nps_score int, days_since_last_visit int, category string, price decimal(18,2)")


def planted_gold(spark, n=4000, seed=4):
    """Made-up gold rows: electronics purchases are likelier for high income and young age, with noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        age = rnd.randint(18, 70)
        income = round(rnd.uniform(0.5, 30), 2)
        p = 0.05 + 0.6 * (income > 15) * (age < 40)
        buy = rnd.random() < p
        rows.append((f"U{i % 800:010d}", "finalizar_compra" if buy else "visualizar_produto",
                     rnd.choice(["mobile", "desktop", None]), rnd.choice(["ios", "android"]), "organico",
                     age if rnd.random() > 0.05 else None, rnd.choice(["F", "M", ""]), Decimal(str(income)),
                     rnd.choice(["Sul", "Norte"]), rnd.randint(1, 60), rnd.randint(0, 3), rnd.randint(0, 5),
                     rnd.randint(0, 10), rnd.randint(0, 30), "Eletrônicos " if buy else "Casa", Decimal("10.00")))
    return spark.createDataFrame(rows, GOLD_DDL).select(*GOLD_COLUMNS)


def test_scores_on_the_test_tables_stay_in_range(spark, small):
    scored = jobs.propensity_train_score(spark, small)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_model_reports_on_the_test_tables(spark, small):
    importance = jobs.feature_importance(spark, small).collect()
    assert len(importance) == 12 and [r.rank for r in importance] == list(range(1, 13))
    assert abs(sum(r.importance for r in importance) - 1.0) < 1e-6
    ranking = jobs.user_propensity_ranking(spark, small).orderBy("rank").collect()
    assert len(ranking) == jobs.gold(spark, small).select("user_id").dropna().distinct().count()
    scores = [r.max_propensity for r in ranking]
    assert scores == sorted(scores, reverse=True) and len({r.user_id for r in ranking}) == len(ranking)
    report = jobs.propensity_evaluation(spark, small).collect()[0]
    assert report.test_rows > 0 and 0 <= report.auc_roc <= 1
