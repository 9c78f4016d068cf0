"""Small synthetic input tables covering the edge cases the jobs must handle.

Values have low cardinality to force ties, ids exceed 32 bits, and each table is skewed towards one group.
Some files and checkpoints are intentionally corrupt.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import numpy as np

from hemifit.sources.inputs import METRIC_COLUMNS, SCHEMAS
from hemifit.sources.study_csv import HEADER
from tests.support import npy_bytes, write_tables

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
BIG_ID = 2**40
FEATURE_SET_WIDTHS = {"X1": 17, "X2": 10, "X3": 3, "X4": 4}


def write_edge_case_tables(folder, seed=0) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {name: getattr(generator, name)() for name in SCHEMAS}
    return write_tables(
        folder,
        **{
            name: generator.random.sample(rows, len(rows))
            for name, rows in tables.items()
        },
    )


def write_empty_tables(folder) -> str:
    """Write empty input tables, populating only the saved models that some jobs require."""
    generator = _EdgeCaseGenerator(0)
    model_tables = {
        "models": generator.models(),
        "model_weights": generator.model_weights(),
    }
    return write_tables(folder, **{**dict.fromkeys(SCHEMAS, ()), **model_tables})


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def _spoil(self, value, probability=0.08):
        return (
            self.random.choice(NON_FINITE_VALUES)
            if self.random.random() < probability
            else value
        )

    def _rarely(self, default, *edge_cases):
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.08 else default
        )

    def _time(self):
        offset = timedelta(
            minutes=20 * self.random.randrange(12),
            microseconds=self.random.choice([0, 1, 250_000]),
        )
        return datetime(2025, 3, 30, tzinfo=UTC) + offset

    def _measurement(self):
        return {
            "zen": self._spoil(self.random.randrange(16) / 10),
            "azi": self._spoil(self.random.uniform(-1, 6)),
            "ufac": self._spoil(
                self.random.choice([100.0, 100.0, 100.0, 50.0, 400.0, 0.0, -0.0])
            ),
            "f_1": self._spoil(
                self._rarely(
                    self.random.expovariate(0.1), 0.0, -3.5, 900.0, 1234566.5, 2.5000005
                )
            ),
        }

    def samples(self):
        folders = (
            ["training"] * 260
            + ["test_validation"] * 150
            + ["Training"] * 5
            + ["größer"]
        )
        rows = [{"folder": folder, **self._measurement()} for folder in folders]
        rows += [
            {
                "folder": "constant",
                "zen": 0.1,
                "azi": None,
                "ufac": 7.0,
                "f_1": math.nan,
            }
        ] * 3
        return [
            {**row, "row_id": BIG_ID * (i % 3 - 1) + 7 * i}
            for i, row in enumerate(rows)
        ]

    def feature_rows(self):
        def make_features(width):
            values = [
                self._spoil(self.random.uniform(-1, 1), 0.01) for _ in range(width - 1)
            ]
            return self._rarely(
                [*values, self.random.choice([100.0, 50.0])],
                values,
                [],
                [*values, 1.0, 2.0],
            )

        rows = [
            {
                "feature_set": name,
                "row_id": BIG_ID + i,
                "features": make_features(width),
            }
            for name, width in FEATURE_SET_WIDTHS.items()
            for i in self.random.sample(range(130), 120 if name == "X4" else 40)
        ]
        rows += [
            {"feature_set": "myX3", "row_id": BIG_ID + i, "features": [0.1, None]}
            for i in range(3)
        ]
        rows += [{"feature_set": "x4", "row_id": BIG_ID, "features": [1.0, 2.0, 3.0]}]
        return [*rows, {"feature_set": "hollow", "row_id": -1, "features": []}]

    def target_rows(self):
        return [
            {"row_id": BIG_ID + i, "f_1": self._measurement()["f_1"]}
            for i in range(5, 140)
        ]

    def scored_rows(self):
        def make_noisy_pair():
            y_true = self._rarely(self.random.randrange(-20, 20) / 8, 0.0)
            return self._spoil(y_true, 0.03), self._spoil(
                y_true + self.random.randrange(-24, 24) / 16, 0.03
            )

        runs = [[make_noisy_pair() for _ in range(size)] for size in (300, 65, 3, 2)]
        runs += [
            [(1.0, 2.0)],
            [(0.3, 0.3)] * 4,
            [(0.3, 0.5), (0.3, 0.1)],
            [(0.0, 0.0)] * 2,
            [(0.0, 1.0), (0.0, 0.0)],
        ]
        runs += [[(1.0, math.nan), (None, 1.0)], [(1.0, 1.5), (2.0, 2.5), (3.0, 3.5)]]
        edge_cases = [
            None,
            "nan",
            "inf",
            "-inf",
            " 1.5e+01 ",
            "12",
            "-.5",
            "1e999",
            "1d",
            "",
            "n/a",
        ]
        return [
            {
                "run_id": BIG_ID + run,
                "row_no": 3 * i - 5,
                "scored_at": self._time(),
                **self._measurement(),
                "y_pred_original": self._rarely(
                    f"{self.random.uniform(-1, 30):.6e}", *edge_cases
                ),
                "true_value": y_true,
                "predicted_value": y_pred,
            }
            for run, pairs in enumerate(runs)
            for i, (y_true, y_pred) in enumerate(pairs)
        ]

    def studies(self):
        keys = [
            ("X4", "standardScaler", 4),
            ("X4", "standardScaler", 5),
            ("X3", "None", 4),
            ("X1", "None", 1),
        ]
        return [
            {
                "study_id": study_id,
                "study_name": f"{name}Model_{normalization}_{iteration}",
                "feature_set": name,
                "normalization": normalization,
                "iteration": iteration,
                "n_inputs": FEATURE_SET_WIDTHS[name],
            }
            for study_id, (name, normalization, iteration) in zip(
                [1, 2, 3, BIG_ID], keys, strict=True
            )
        ]

    def _trial(self, index, study_id):
        params = {
            "lr": self._rarely(
                10 ** self.random.uniform(-5, -2),
                0.0,
                -0.001,
                0.0025,
                0.00125,
                *NON_FINITE_VALUES,
            ),
            "bs": self._rarely(self.random.choice([64, 128, 512, 1024]), None),
            "wd": self._rarely(10 ** self.random.uniform(-6, -3.4), None, math.nan),
            "nhl": self._rarely(self.random.randint(1, 3), None, 0, 70),
            "nhu": self._rarely(self.random.randint(8, 99), None, 0, -4),
            "width": self._rarely(
                self.random.choice(["constant", "upward", "downward"]),
                None,
                "Upward",
                "größer",
                "",
            ),
            "dropout": self._rarely(self.random.uniform(0, 0.5), None, math.inf),
        }
        states = (
            ["COMPLETE"] * 5
            + ["PRUNED"] * 3
            + ["FAIL", "RUNNING", "RUNNING", "WAITING", "complete"]
        )
        return {
            "trial_id": BIG_ID + index,
            "study_id": study_id,
            "trial_number": index * 37 % 1009,
            "state": self.random.choice(states),
            "value": self._spoil(self.random.randint(1, 12) / 100),
            "start_ts": self._rarely(self._time(), None),
            "end_ts": self._rarely(self._time(), None),
            "params": self._rarely(params, None),
        }

    def trials(self):
        trials = [
            self._trial(i, study_id)
            for i, study_id in enumerate([1] * 110 + [2] * 14 + [3] + [99] * 12)
        ]
        small_model_params = {
            "lr": 0.01,
            "bs": 16,
            "wd": 0.0,
            "nhl": 1,
            "nhu": 8,
            "width": "constant",
            "dropout": 0.0,
        }
        trials[0] |= {"state": "COMPLETE", "value": 0.005, "params": small_model_params}
        return trials

    def trial_updates(self):
        updates = [
            {
                "update_id": BIG_ID - i,
                "updated_at": self._time(),
                **self._trial(index, self._rarely(2, 1, 77)),
            }
            for i, index in enumerate(self.random.choices(range(90, 160), k=220))
        ]
        return updates + updates[:30]

    def epoch_reports(self):
        reports = [
            {
                "trial_id": BIG_ID + index,
                "epoch": epoch,
                "reported_at": self._time(),
                **{
                    name: self._spoil(self.random.randint(-1, 12) / 2)
                    for name in METRIC_COLUMNS
                },
            }
            for index in self.random.sample(range(145), 125)
            for epoch in (1, 2, 25, 26, 50, 100)
            if self.random.random() < 0.9
        ]
        return reports + reports[::7] + reports[:1] * 300

    def _result_line(self, index):
        fields = [
            index,
            "upward",
            self.random.randrange(9),
            self.random.randrange(1000, 9000),
            64,
            2,
            1e-3,
            128,
        ]
        fields += [
            1e-05,
            0.25,
            self.random.uniform(1, 9),
            0.9,
            self.random.randint(1, 4) / 10,
            1.5,
        ]
        edge_cases = [
            "",
            "inf",
            "-inf",
            "nan",
            "NaN",
            "7.0",
            "2.5",
            "1e3",
            "3000000000",
            "1e30",
            "abc",
            ' "x',
        ]
        return ",".join(self._rarely(str(field), *edge_cases) for field in fields)

    def result_files(self):
        def make_csv(n_lines, newline):
            lines = [self._result_line(i) for i in range(n_lines)]
            return newline.join(
                [
                    HEADER,
                    *lines,
                    "",
                    HEADER,
                    *lines[:3],
                    lines[0] + ",extra",
                    lines[0][:20],
                ]
            )

        line = "0,constant,1,500,8,1,0.1,64,0.0,0.0,2.0,0.9,0.5,1.0"
        files = {
            "X4/X4Model_standardScaler_4/study_results.csv": make_csv(60, "\n"),
            "X3/X3Model_standardScaler_4/study_results.csv": make_csv(15, "\r\n"),
            "F-din +%41/F-din +%41Model_odd_name_12/study_results.csv": f"{line}\n{line}",
            "X2/X2Model_None_1/study_results.csv": HEADER + "\n",
            "X1/X1Model_None_1/study_results.csv": "",
            "X4/X4Model_standardScaler_4/study_results.csv.bak": make_csv(3, "\n"),
            "X4/X3Model_standardScaler_5/study_results.csv": make_csv(3, "\n"),
            "X4/X4Model_standardScaler_last/study_results.csv": make_csv(3, "\n"),
        }
        return [
            {
                "path": f"tuning_results/{path}",
                "modified_at": self._time(),
                "content": text,
            }
            for path, text in files.items()
        ]

    def array_files(self):
        matrix = np.reshape(
            [
                self._rarely(self.random.uniform(-9, 9), np.nan, np.inf)
                for _ in range(160)
            ],
            (40, 4),
        )
        target = matrix[:, 0] + 1
        int_matrix = np.arange(-9, 15).reshape(8, 3)
        files = {
            "a/y": npy_bytes(target[:30]),
            "a/X4": npy_bytes(np.asfortranarray(matrix.astype(">f4")), (2, 0)),
            "a/X3": npy_bytes(int_matrix.astype(">i8")),
            "a/X2": npy_bytes(np.zeros((0, 10))),
            "a/flat": npy_bytes(target),
            "a/Y": npy_bytes(np.zeros((2, 0))),
            "lot ü+%20/y": npy_bytes(int_matrix[:, :1].astype("<i4")),
            "lot ü+%20/X3": npy_bytes(matrix) + b"trailing bytes",
            "lot ü+%20/X4": npy_bytes(matrix[:, :2]),
            "broken/y": npy_bytes(target),
            "broken/X1": npy_bytes(matrix)[:-1],
            "broken/X2": npy_bytes(matrix)[:40],
            "broken/X3": npy_bytes(np.array([{}, None], dtype=object)),
            "broken/X4": npy_bytes(np.zeros((2, 2, 2))),
            "broken/half": npy_bytes(matrix.astype("f2")),
            "broken/scalar": npy_bytes(1.0),
            "broken/empty": b"",
            "broken/text": b"no array here\n",
            "wide_target/y": npy_bytes(int_matrix),
            "wide_target/X3": npy_bytes(int_matrix),
            "no_target/X4": npy_bytes(matrix),
            "no_rows/y": npy_bytes(np.zeros(0)),
            "no_rows/X4": npy_bytes(np.zeros((0, 4))),
            "a/deeper/X4": npy_bytes(matrix),
        }
        paths = {
            f"data_training/{name}.npy": content for name, content in files.items()
        }
        paths |= {
            "data_training/a/X1.NPY": npy_bytes(matrix),
            "elsewhere/a/y.npy": npy_bytes(target),
        }
        return [
            {"path": path, "modified_at": self._time(), "content": content}
            for path, content in paths.items()
        ]

    def models(self):
        def make_model_card(
            name,
            stage="final",
            width="constant",
            lams=(None,),
            y_lam=None,
            trial_id=None,
        ):
            feature_set, normalization = name.split("_")[:2]
            n_inputs = FEATURE_SET_WIDTHS[feature_set]
            return {
                "model_name": name,
                "stage": stage,
                "trial_id": trial_id,
                "feature_set": feature_set,
                "normalization": normalization,
                "width": width,
                "nhl": 2,
                "nhu": 3,
                "dropout": 0.2,
                "n_inputs": n_inputs,
                "x_scalers": [
                    {
                        "center": 0.1 * i,
                        "spread": 90.0 if i == n_inputs - 1 else 1.5,
                        "lam": lams[i % len(lams)],
                    }
                    for i in range(n_inputs)
                ],
                "y_scaler": {"center": 1.5, "spread": 4.0, "lam": y_lam},
            }

        cards = [
            make_model_card("X3_standardScaler"),
            make_model_card("X4_standardScaler", width="upward"),
            make_model_card("X3_powerTransformer", lams=(0.0, 2.0, 0.5), y_lam=0.0),
            make_model_card("X4_powerTransformer", lams=(2.0, -0.5), y_lam=-0.5),
            make_model_card("X2_powerTransformer", y_lam=2.5),
            make_model_card("X4_standardScaler_trial", "trial", trial_id=BIG_ID),
            *(make_model_card(f"X3_None_draft{i}", "draft") for i in range(5)),
            make_model_card("X3_None_tapered", "draft", width="tapered"),
            make_model_card("X3_None_weightless", "trial"),
        ]
        return [
            {"model_id": model_id, **fields} for model_id, fields in enumerate(cards)
        ]

    def model_weights(self):
        chunks = {}
        for model in self.models()[:-1]:
            layer_sizes = [
                model["n_inputs"],
                3,
                6 if model["width"] == "upward" else 3,
                1,
            ]
            for layer, (n_inputs, n_units) in enumerate(pairwise(layer_sizes)):
                lengths = {("bias", 0): n_units} | {
                    ("weight", unit): n_inputs for unit in range(n_units)
                }
                for (kind, chunk), length in lengths.items():
                    cells = [self.random.uniform(-0.6, 1) for _ in range(length)]
                    chunks[model["model_id"], layer, kind, chunk] = cells
        del chunks[6, 1, "bias", 0]
        chunks[7, 1, "weight", 5] = chunks.pop((7, 1, "weight", 1))
        chunks[8, 0, "weight", 0].append(chunks[8, 0, "weight", 1].pop())
        chunks[9, 0, "bias", 0][0], chunks[9, 2, "weight", 0][1] = None, math.nan
        chunks[10, 3, "weight", 0] = chunks[10, 0, "scale", 0] = chunks[
            404, 0, "bias", 0
        ] = [1.0]
        key_cols = ("model_id", "layer", "kind", "chunk")
        return [
            {**dict(zip(key_cols, key, strict=True)), "cells": cells}
            for key, cells in chunks.items()
        ]
