"""Command line: train or import models, rescore stored messages, or run the sensor streams.

    python -m regimewatch train   --history PATH --catalog DIR [--model NAME] [--k 3]
    python -m regimewatch retrain --messages PATH --catalog DIR [--model NAME] [--bound 1.1]
    python -m regimewatch import  --models DIR --limits DIR --catalog DIR
    python -m regimewatch rescore --messages PATH --catalog DIR --out DIR [--model NAME]
    python -m regimewatch stream  --bootstrap HOSTS --plc-topic T --pi-topic T --catalog DIR --out DIR

A catalog folder holds ``centers/`` and ``limits/``, each by model name
and training run.  Outputs and stream checkpoints go under ``--out``, which on a cluster
must be shared storage.
"""

from __future__ import annotations

import argparse

from regimewatch.operators.catalog import load_model
from regimewatch.operators.importing import import_models
from regimewatch.operators.readings import feature_extract
from regimewatch.operators.sinks import reading_table
from regimewatch.plans.batch import rescore
from regimewatch.plans.history import train_model
from regimewatch.plans.retraining import DRIFT_BOUND, retrain_if_drifted
from regimewatch.plans.tables import DEFAULT_MODEL
from regimewatch.session import build_session
from regimewatch.sources.tables import read_catalog, read_history_files, read_topic_table
from regimewatch.streaming import jobs, sources


def _model(spark, catalog: str, name: str):
    return load_model(*read_catalog(spark, f"{catalog}/centers", f"{catalog}/limits"), name)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="regimewatch")
    sub = p.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="fit k-means on historical files and save the model")
    t.add_argument("--history", required=True, help="folder of historical JSON files")
    t.add_argument("--catalog", required=True)
    t.add_argument("--model", default=DEFAULT_MODEL)
    t.add_argument("--k", type=int, default=3)
    t.add_argument("--max-iter", type=int, default=20)
    d = sub.add_parser("retrain", help="fit a model again on stored PLC messages that have drifted from its limits")
    d.add_argument("--messages", required=True, help="Parquet table of topic records")
    d.add_argument("--catalog", required=True)
    d.add_argument("--model", default=DEFAULT_MODEL)
    d.add_argument("--bound", type=float, default=DRIFT_BOUND, help="live mean distance over stored limit")
    i = sub.add_parser("import", help="bring models that MLlib saved as folders into the catalog")
    i.add_argument("--models", required=True, help="folder with one folder per saved model")
    i.add_argument("--limits", required=True, help="folder with one folder of limits per model")
    i.add_argument("--catalog", required=True)
    r = sub.add_parser("rescore", help="score every stored PLC message with a saved model")
    r.add_argument("--messages", required=True, help="Parquet table of topic records")
    r.add_argument("--catalog", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--model", default=DEFAULT_MODEL)
    r.add_argument("--limit-rule", choices=("own", "cluster0"), default="own")
    s = sub.add_parser("stream", help="run the Pi ingest and PLC scoring streams")
    s.add_argument("--bootstrap", required=True)
    s.add_argument("--plc-topic", required=True)
    s.add_argument("--pi-topic", required=True)
    s.add_argument("--catalog", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--model", default=DEFAULT_MODEL)
    s.add_argument("--limit-rule", choices=("own", "cluster0"), default="own", help="the limit that marks an alert")
    args = p.parse_args(argv)

    spark = build_session()
    if args.command == "train":
        out = train_model(spark, read_history_files(spark, args.history), args.model, args.k, args.max_iter,
                          f"{args.catalog}/centers", f"{args.catalog}/limits")
        out.show(truncate=False)
    elif args.command == "retrain":
        live = feature_extract(read_topic_table(spark, args.messages, spread=True))
        retrain_if_drifted(spark, live, args.model, f"{args.catalog}/centers", f"{args.catalog}/limits", args.bound).show(truncate=False)
    elif args.command == "import":
        import_models(spark, args.models, args.limits, f"{args.catalog}/centers", f"{args.catalog}/limits").show(truncate=False)
    elif args.command == "rescore":
        model = _model(spark, args.catalog, args.model)
        rescore(read_topic_table(spark, args.messages, spread=True), model, args.out, limit_rule=args.limit_rule)
    else:
        model = _model(spark, args.catalog, args.model)
        plc = sources.kafka_topic(spark, args.bootstrap, args.plc_topic, group_id=f"{args.plc_topic}-scoring")
        pi = sources.kafka_topic(spark, args.bootstrap, args.pi_topic, group_id=f"{args.pi_topic}-ingest")
        jobs.run_sensor_streams(spark, plc, pi, model, jobs.PlcOutputs.under(f"{args.out}/plc"),
                                reading_table(f"{args.out}/pi/pi_readings"), f"{args.out}/checkpoints",
                                limit_rule=args.limit_rule)


if __name__ == "__main__":
    main()
