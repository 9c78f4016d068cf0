"""Command-line interface: ``python -m hemifit run|job|list``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from hemifit import modes
from hemifit.experiment import MODES, Experiment, Settings
from hemifit.functions.losses import LOSSES
from hemifit.network.architecture import WIDTHS
from hemifit.network.optimizers import OPTIMIZERS
from hemifit.operators.scaling import NORMALIZATIONS
from hemifit.plans import get_all_jobs
from hemifit.session import build_session
from hemifit.sources.tables import save_table
from hemifit.studies.pruning import PRUNERS

MAX_DISPLAY_ROWS = 40
_NUMERIC_SETTINGS = {
    "workers": "least number of workers that share the training of one network",
    "max_workers": "number up to which workers are added for large data or networks",
    "local_steps": "most steps that a worker takes between two averagings",
    "train_share": "share of the rows to train on",
    "val_share": "share of the rows to validate on",
    "scene_factor": "factor level of the predicted surface",
    "grid_size": "points along each angle of the predicted surface",
    "nhl": "hidden layers in explore mode",
    "nhu": "hidden units in explore mode",
    "dropout": "dropout in explore mode",
    "learning_rate": "learning rate in explore mode",
    "weight_decay": "weight decay in explore mode",
    "batch_size": "batch size in explore mode",
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data-dir", default=".", help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output-dir", required=True, help="folder for everything that is written"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit chooses it"
    )

    parser = argparse.ArgumentParser(
        prog="hemifit", description="Regression modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs")

    job_parser = subparsers.add_parser(
        "job",
        parents=[common_parser],
        help="run one job and save its result as jobs/<name>",
    )
    job_parser.add_argument("name", choices=sorted(get_all_jobs()), metavar="name")

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser],
        help="prepare and profile the data, then run a mode",
    )
    run_parser.add_argument("mode", choices=MODES)
    run_parser.add_argument("--feature-set", default=Settings.feature_set)
    run_parser.add_argument(
        "--normalization", default=Settings.normalization, choices=NORMALIZATIONS
    )
    run_parser.add_argument("--iteration", default=Settings.iteration, type=int)
    run_parser.add_argument(
        "--trials", type=int, help="trials that the study should reach (100)"
    )
    run_parser.add_argument(
        "--more-trials", type=int, help="trials to add to those that the study has"
    )
    run_parser.add_argument(
        "--parallel-trials",
        type=int,
        help="trials that train at once (as many as fill the cluster)",
    )
    run_parser.add_argument(
        "--trial-number",
        type=int,
        help="retrain or predict with this trial instead of the best",
    )
    run_parser.add_argument(
        "--model-name", help="predict with this saved model instead of a trial"
    )
    for name, help_text in _NUMERIC_SETTINGS.items():
        flag = "--" + name.replace("_", "-")
        default = getattr(Settings, name)
        run_parser.add_argument(
            flag, default=default, type=type(default), help=f"{help_text} ({default})"
        )
    run_parser.add_argument(
        "--width",
        default=Settings.width,
        choices=WIDTHS,
        help="layer widths in explore mode",
    )
    run_parser.add_argument(
        "--optimizer",
        default=Settings.optimizer,
        choices=OPTIMIZERS,
        help="optimizer in explore mode",
    )
    run_parser.add_argument(
        "--loss",
        default=Settings.loss,
        choices=LOSSES,
        help="loss in training and explore mode",
    )
    run_parser.add_argument(
        "--epochs", type=int, help="epochs per network (100 in tuning, else 120)"
    )
    run_parser.add_argument(
        "--pruner",
        default=Settings.pruner,
        choices=PRUNERS,
        help="how weak trials are stopped",
    )
    run_parser.add_argument(
        "--save-every",
        type=int,
        help="epochs between saves that a rerun continues from",
    )
    run_parser.add_argument(
        "--arrays-dir",
        help="read <feature set>.npy and y.npy from here instead of the tables",
    )
    run_parser.add_argument(
        "--lots-dir", help="read data_training/<lot>/ from here instead of the tables"
    )
    run_parser.add_argument(
        "--results-dir",
        help="read tuning_results/ from here instead of the result_files table",
    )
    run_parser.add_argument(
        "--study-reports", action=argparse.BooleanOptionalAction, default=True
    )
    run_parser.add_argument(
        "--scene", action=argparse.BooleanOptionalAction, default=True
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(get_all_jobs().items()):
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hemifit").setLevel(logging.INFO)
    if args.command == "run":
        try:
            settings = Settings(
                **{field.name: getattr(args, field.name) for field in fields(Settings)}
            )
        except ValueError as error:
            parser.error(str(error))
        result_df = modes.run(
            Experiment(
                build_session(args.master), args.data_dir, args.output_dir, settings
            )
        )
    else:
        job = get_all_jobs()[args.name]
        job_kwargs = (
            {"output_dir": args.output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        job_df = job(build_session(args.master), args.data_dir, **job_kwargs)
        result_df = save_table(job_df, f"{args.output_dir}/jobs/{args.name}")
    result_df.show(MAX_DISPLAY_ROWS, truncate=80)


if __name__ == "__main__":
    main()
