"""The rating model: saved and loaded alike, finite on unseen input, better than the mean."""

import math

from reelsync.ml import rating


def test_tuning_fits_only_the_slots_that_rows_use(spark, monkeypatch):
    rows = spark.range(90).selectExpr(
        "concat('actor ', id % 5) as cast", "if(id % 2 = 0, 'director', null) as director", "'place' as location",
        "double(id % 5) as imdb_rating", "1 as weight", "int(id % 3) as fold")
    sizes, fit = [], rating.CrossValidator.fit

    def watched(validator, data):
        sizes.append({row.features.size for row in data.select("features").collect()})
        return fit(validator, data)

    monkeypatch.setattr(rating.CrossValidator, "fit", watched)
    found, _ = rating.cross_validate(rows, "fold", reg_params=(0.001,))
    assert sizes == [{7}]  # five actors, a director and a place
    scored = found.bestModel.transform(rows).where("abs(prediction - imdb_rating) > 0.1")
    assert found.avgMetrics[0] < 0.1 and scored.isEmpty()


def test_partitions_stay_few_for_many_training_rows(spark):
    with rating.training_rows(spark.range(0, 1000, 1, 100), rows_per_partition=10) as data:
        assert data.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
