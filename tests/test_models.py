import json
import random

from pyspark.sql import functions as F

from logshelf.operators import models as MD


def events(spark, records):
    raw = spark.createDataFrame([(a, json.dumps(r)) for a, r in records], "app_id string, line string")
    return raw.select(F.from_json("line", MD.FEATURE_SCHEMA).alias("r"), "app_id",
                      F.lit("2026-09-01").alias("dt"), F.lit("00").alias("hour")).select("r.*", "dt", "hour", "app_id")


def synthetic_logs(seed=5, apps=60):
    """Made-up event records: a job fails when many of its tasks fail; durations follow task counts."""
    rng = random.Random(seed)
    recs = []
    for a in range(apps):
        app = f"app_{a:03d}"
        recs.append((app, {"Event": "SparkListenerEnvironmentUpdate",
                           "Spark Properties": {"spark.executor.memory": rng.choice(["4g", "8g"]),
                                                "spark.executor.cores": "2"}}))
        stage = 0
        for job in range(8):
            stages = [stage, stage + 1]
            stage += 2
            bad = rng.random() < 0.3
            recs.append((app, {"Event": "SparkListenerJobStart", "Job ID": job, "Stage IDs": stages}))
            for s in stages:
                n = rng.randint(5, 60)
                for t in range(n):
                    failed = bad and rng.random() < 0.5
                    recs.append((app, {"Event": "SparkListenerTaskEnd", "Stage ID": s, "Stage Attempt ID": 0,
                                       "Task Info": {"Task ID": s * 1000 + t},
                                       "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
                                       "Task Metrics": {"Executor Run Time": rng.randint(100, 2000),
                                                        "Input Metrics": {"Bytes Read": n * 1000}}}))
                duration = int(n * 200 * rng.uniform(0.8, 1.25))
                recs.append((app, {"Event": "SparkListenerStageCompleted",
                                   "Stage Info": {"Stage ID": s, "Stage Attempt ID": 0, "Number of Tasks": n,
                                                  "Submission Time": 1000, "Completion Time": 1000 + duration}}))
            recs.append((app, {"Event": "SparkListenerJobEnd", "Job ID": job,
                               "Job Result": {"Result": "JobFailed" if bad else "JobSucceeded"}}))
    return recs


def test_job_failure_classifier_separates_held_out_jobs(spark):
    out = MD.job_failure_classifier(events(spark, synthetic_logs())).toPandas()
    test = out[out.held_out]
    assert len(test) > 20 and set(test.failed) == {0, 1}
    pos = test[test.failed == 1].probability.values
    neg = test[test.failed == 0].probability.values
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc > 0.9
    assert (test.failed == test.predicted).mean() > 0.85


def test_stage_duration_forecast_beats_the_mean_held_out(spark):
    out = MD.stage_duration_forecast(events(spark, synthetic_logs())).toPandas()
    import numpy as np
    train, test = out[~out.held_out], out[out.held_out]
    assert len(test) > 20
    model_err = np.abs(np.log1p(test.predicted_ms) - np.log1p(test.duration_ms)).mean()
    mean_err = np.abs(np.log1p(train.duration_ms).mean() - np.log1p(test.duration_ms)).mean()
    assert model_err < 0.5 * mean_err


def test_split_is_by_application(spark):
    df = spark.createDataFrame([(f"app_{i}",) for i in range(400)], "app_id string")
    share = df.select(MD.held_out(F.col("app_id")).cast("double").alias("h")).agg(F.avg("h")).first()[0]
    assert 0.15 < share < 0.35


def test_no_prediction_without_a_model(spark):
    # Made-up records: one application with one successful job of one stage.
    logs = events(spark, [
        ("app_1", {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0]}),
        ("app_1", {"Event": "SparkListenerStageCompleted", "Stage Info": {
            "Stage ID": 0, "Stage Attempt ID": 0, "Number of Tasks": 1, "Submission Time": 1000, "Completion Time": 1500}}),
        ("app_1", {"Event": "SparkListenerJobEnd", "Job ID": 0, "Job Result": {"Result": "JobSucceeded"}})])
    job, = MD.job_failure_classifier(logs).collect()
    assert (job.failed, job.probability, job.predicted) == (0, None, None)
    stage, = MD.stage_duration_forecast(logs).collect()
    assert (stage.duration_ms, stage.predicted_ms) == (500, None)


def test_logs_are_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)
    logs = events(spark, synthetic_logs(apps=12))

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    MD.job_failure_classifier(logs.mapInArrow(count, logs.schema)).collect()
    assert parsed.value == logs.count()
