"""CLI command that runs a streaming job on an inbox directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from coverbook.cli.parsing import add_command
from coverbook.schemas import FORM_SCHEMA, RECORD_SCHEMA, REQUEST_SCHEMA
from coverbook.streaming import landing, masters, monitoring, persons
from coverbook.streaming.runner import StreamRunner, csv_stream, parquet_stream

# Maps each job name to its start function and input schema.
STREAMS = {
    "land-files": (landing.start_file_landing, RECORD_SCHEMA),
    "land-unique": (landing.start_unique_landing, RECORD_SCHEMA),
    "bronze": (masters.start_bronze, RECORD_SCHEMA),
    "masters": (masters.start_masters, RECORD_SCHEMA),
    "hourly-figures": (monitoring.start_hourly_figures, RECORD_SCHEMA),
    "bursts": (monitoring.start_bursts, RECORD_SCHEMA),
    "unregistered": (monitoring.start_unregistered_alerts, RECORD_SCHEMA),
    "append-forms": (persons.start_form_appends, FORM_SCHEMA),
    "person-states": (persons.start_person_states, REQUEST_SCHEMA),
}


def stream(spark: SparkSession, args: Namespace) -> None:
    """Process new files in an inbox directory, once or continuously."""
    start_query, schema = STREAMS[args.job]
    if (args.job == "unregistered") != bool(args.persons):
        raise SystemExit(
            "--persons is needed by the job 'unregistered' and by no other"
        )
    job_kwargs = {"persons": spark.read.parquet(args.persons)} if args.persons else {}
    read_stream = csv_stream if args.format == "csv" else parquet_stream
    stream_df = read_stream(
        spark, args.inbox, schema, maxBytesPerTrigger=str(args.batch_gib * 2**30)
    )
    start_query(
        stream_df,
        args.target,
        StreamRunner(args.checkpoint, args.interval),
        **job_kwargs
    ).awaitTermination()


def register(subparsers) -> None:
    """Register the ``stream`` subcommand."""
    parser = add_command(subparsers, stream)
    parser.add_argument("job", choices=STREAMS)
    parser.add_argument("inbox", help="folder in which complete files appear")
    parser.add_argument("target", help="URI of the dataset or table to maintain")
    parser.add_argument(
        "checkpoint", help="shared folder for the stream's progress and state"
    )
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    parser.add_argument(
        "--interval", help="keep running and look for files this often: '1 minute'"
    )
    parser.add_argument(
        "--batch-gib", type=int, default=100, help="input size of a full batch"
    )
    parser.add_argument("--persons", help="Parquet of the registered persons")
