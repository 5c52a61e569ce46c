"""Reviews of a mixed batch go to the models of their own language."""

from pyspark.sql import functions as F

from reviewguard.models import linear
from reviewguard.plans.language_jobs import LanguageModels, assess_by_language


def _models(spark, good, bad):
    rows = [(f"{good} film", 1, 9.0), (f"{bad} film", -1, 2.0)] * 4
    train = spark.createDataFrame(rows, "text_cleaned string, label int, score double")
    return LanguageModels(F.lower, linear.fit_sentiment(train, max_iter=20), linear.fit_ridge(train, "score", max_iter=20))


def test_each_review_is_assessed_by_its_language(spark):
    # words made up for the test: "bono" praises in one language and blames in the other
    models = {"aa": _models(spark, "bono", "malo"), "bb": _models(spark, "malo", "bono")}
    asked = [(1, "aa", "BONO film"), (2, "bb", "bono film"), (3, "aa", None), (4, "bb", ""), (5, "cc", "bono"), (6, None, "bono")]
    rows = {r.id: r for r in assess_by_language(spark.createDataFrame(asked, "id int, lang string, review_text string"), models).collect()}
    assert {i: r.predicted_sentiment for i, r in rows.items()} == {1: 1, 2: -1, 3: None, 4: None, 5: None, 6: None}
    assert rows[1].predicted_score > 5 > rows[2].predicted_score and rows[3].predicted_score is None
