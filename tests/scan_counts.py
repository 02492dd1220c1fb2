"""Print how many stages of each query scan the sales table, using a separate session with auto-broadcast disabled.

python -m tests.scan_counts STORE EMPTY_FOLDER QUERY...
"""

import json
import sys
from collections import Counter
from pathlib import Path

from tillwright import build_session
from tillwright.cli import discover_queries


def scan_metrics(node):
    if "/venta.parquet" in node["metadata"].get("Location", ""):
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from scan_metrics(child)


def main(store_path, log_dir, *query_names):
    log_conf = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    sql_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "2",
        "maxMetadataStringLength": "1000",
    }
    spark_conf = {f"spark.eventLog.{name}": value for name, value in log_conf.items()}
    spark = build_session(
        "local[4]",
        spark_conf | {f"spark.sql.{name}": value for name, value in sql_conf.items()},
    )
    log_path = Path(log_dir, spark.sparkContext.applicationId)
    for name in query_names:
        spark.sparkContext.setLocalProperty("query", name)
        discover_queries()[name](spark, store_path).collect()
    spark.stop()

    events = [json.loads(line) for line in log_path.open()]
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    metric_ids = {metric_id for plan in plans for metric_id in scan_metrics(plan)}
    query_by_stage, scans = {}, Counter()
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                "query"
            ]
        elif event["Event"] == "SparkListenerStageCompleted":
            stage = event["Stage Info"]
            scans[query_by_stage[stage["Stage ID"]]] += sum(
                acc["ID"] in metric_ids for acc in stage["Accumulables"]
            )
    print(json.dumps(scans))


if __name__ == "__main__":
    main(*sys.argv[1:])
