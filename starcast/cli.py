"""The command line. ``python -m starcast --help`` lists the commands."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starcast.jobs import discover_table_jobs
from starcast.operators.boosting import TreeSettings
from starcast.operators.features import NEUTRAL_STARS, ColdStart
from starcast.operators.model import QUICK, TUNED
from starcast.operators.profiles import DEFAULT_AS_OF
from starcast.operators.reports import figures
from starcast.plans import files, intake
from starcast.scratch import materialize
from starcast.session import build_session
from starcast.sources.csv_output import write_predictions
from starcast.sources.dataset import DatasetLayout
from starcast.sources.saved_models import load_settings
from starcast.sources.store import Store
from starcast.sources.tables import Tables

PRESETS = {"tuned": TUNED, "quick": QUICK}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    args.command(args)


def predict(args: argparse.Namespace) -> None:
    """Go from a dataset folder and a scoring file to a prediction file and an error report."""
    spark = build_session()
    run = files.predict_ratings_end_to_end(
        spark,
        args.dataset_dir,
        args.scoring_file,
        args.output_path,
        options=_feature_options(args),
        settings=_tree_settings(spark, args),
        single_file=args.single_file,
        model_dir=args.save_model,
    )
    run.report.show(truncate=False)


def features(args: argparse.Namespace) -> None:
    """Write the training and the scoring feature file, and print their paths."""
    options = _feature_options(args)
    paths = files.build_feature_files(
        build_session(), args.dataset_dir, args.scoring_file, args.output_dir, options
    )
    print(*paths, sep="\n")


def train(args: argparse.Namespace) -> None:
    """Train on one feature file and write the predictions for another."""
    spark = build_session()
    predictions = files.train_and_score(
        spark, args.train_features, args.score_features, _tree_settings(spark, args)
    )
    write_predictions(materialize(predictions), args.output_path, args.single_file)


def evaluate(args: argparse.Namespace) -> None:
    """Print the error distribution of a prediction file."""
    files.evaluate_prediction_file(
        build_session(), args.label_file, args.prediction_file
    ).show(truncate=False)


def convert(args: argparse.Namespace) -> None:
    """Turn a dataset folder and a scoring file into the Parquet tables that run takes."""
    spark = build_session()
    layout = DatasetLayout(args.train_file, args.signup_field)
    intake.convert_dataset(
        spark, args.dataset_dir, args.scoring_file, args.tables_dir, layout
    )
    if args.predictions:
        intake.convert_predictions(spark, args.predictions, args.tables_dir)
    intake.count_table_rows(Tables(spark, args.tables_dir)).show()


def receive(args: argparse.Namespace) -> None:
    """Add newly delivered folders to the tables, for the loading and merging jobs to take up."""
    intake.receive_folders(build_session(), args.folders, args.tables_dir)


def run(args: argparse.Namespace) -> None:
    """Run one of the jobs on a folder of Parquet tables."""
    spark = build_session()
    job = discover_table_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    options = {}
    if args.store:
        if "output_dir" not in accepted:
            raise SystemExit(
                f"{args.job} keeps no store. To write its rows, use --result."
            )
        options["output_dir"] = args.store
    if args.settings:
        if "settings" not in accepted:
            raise SystemExit(f"{args.job} takes no tree settings.")
        options["settings"] = _tree_settings(spark, args)
    result = job(spark, args.tables_dir, **options)
    for name, value in figures(result).items():
        print(f"{name}: {value}")
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=False)


def jobs(args: argparse.Namespace) -> None:
    """List the jobs that run takes."""
    for name, job in discover_table_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _feature_options(args: argparse.Namespace) -> files.FeatureOptions:
    layout = DatasetLayout(args.train_file, args.signup_field)
    cold_start = None if args.mean_cold_start else ColdStart(*args.cold_start)
    return files.FeatureOptions(layout, args.as_of, cold_start, args.with_state)


def _tree_settings(spark: SparkSession, args: argparse.Namespace) -> TreeSettings:
    return PRESETS.get(args.settings) or load_settings(Store(spark, args.settings))


def _parser() -> argparse.ArgumentParser:
    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--train-file",
        default=DatasetLayout.train_file,
        help="name of the training CSV",
    )
    naming.add_argument(
        "--signup-field",
        default=DatasetLayout.signup_field,
        help="user field with the sign-up date",
    )
    reading = argparse.ArgumentParser(add_help=False, parents=[naming])
    reading.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="day on which account ages are taken",
    )
    reading.add_argument(
        "--cold-start",
        type=float,
        nargs=2,
        default=[NEUTRAL_STARS, NEUTRAL_STARS],
        metavar=("USER", "BUSINESS"),
        help="stars of an unknown user and of an unknown business",
    )
    reading.add_argument(
        "--mean-cold-start",
        action="store_true",
        help="take those stars from the dataset's means",
    )
    reading.add_argument(
        "--with-state",
        action="store_true",
        help="make the business's state a model input",
    )
    settings_help = "tuned, quick, or the store of tune_hyperparameters"
    training = argparse.ArgumentParser(add_help=False)
    training.add_argument("--settings", default="tuned", help=settings_help)
    training.add_argument(
        "--single-file",
        action="store_true",
        help="write one file instead of a folder of parts",
    )

    parser = argparse.ArgumentParser(
        prog="starcast", description="Predict the stars a user would give a business."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command, *paths: str, parents: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            parents=parents,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        return added

    predicting = add(
        predict,
        "dataset_dir",
        "scoring_file",
        "output_path",
        parents=[reading, training],
    )
    predicting.add_argument(
        "--save-model",
        metavar="STORE",
        help="store in which the scoring jobs find the model",
    )
    add(features, "dataset_dir", "scoring_file", "output_dir", parents=[reading])
    add(train, "train_features", "score_features", "output_path", parents=[training])
    add(evaluate, "label_file", "prediction_file")
    converting = add(
        convert, "dataset_dir", "scoring_file", "tables_dir", parents=[naming]
    )
    converting.add_argument(
        "--predictions", help="a prediction file for the evaluation and blending jobs"
    )
    add(receive, "tables_dir").add_argument("folders", nargs="+")
    add(jobs)
    running = add(run)
    running.add_argument("job", choices=discover_table_jobs(), metavar="job")
    running.add_argument("tables_dir")
    running.add_argument(
        "--store", help="folder in which the job keeps its tables or model between runs"
    )
    running.add_argument("--settings", help=f"for a job that trains: {settings_help}")
    running.add_argument(
        "--result",
        help="new folder for all result rows as Parquet, instead of printing the first",
    )
    return parser
