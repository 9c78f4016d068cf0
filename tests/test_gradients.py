"""Tests for gradients and optimizer steps against finite differences and the standard update rules."""

import numpy as np
import pytest

from hemifit.network import layers, vector_sums
from hemifit.network.architecture import Architecture
from hemifit.plans.training import jobs
from tests import by_hand
from tests.support import assert_same_rows, read_records, write_records, write_tables


def load_network_and_data(folder):
    (network,) = by_hand.load_networks(folder, model_name="X3_standardScaler")
    rows = by_hand.read_valid_samples(folder, "training")
    return (
        network,
        network.scaled_inputs(rows[["zen", "azi", "ufac"]].to_numpy()),
        network.scaled_targets(rows.f_1),
    )


def update(optimizer, step, grad, m, v):
    """Return a tensor's update before scaling by the learning rate, along with the new moments."""
    if optimizer == "adam":
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        return m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8), m, v
    if optimizer == "sgd":
        m = 0.9 * m + grad
        return grad + 0.9 * m, m, v
    v = 0.99 * v + 0.01 * grad**2
    m = 0.9 * m + grad / (np.sqrt(v) + 1e-8)
    return m, m, v


def expected_trace(folder):
    for optimizer in ("adam", "sgd", "rmsprop"):
        network, inputs, targets = load_network_and_data(folder)
        moments = dict.fromkeys(network.tensors, (0.0, 0.0))
        for step in range(6):
            loss, gradient = network.loss_and_gradient(inputs, targets)
            yield {"optimizer": optimizer, "step": step, "loss": loss}
            for key, tensor in network.tensors.items():
                delta, *moments[key] = update(
                    optimizer, step + 1, gradient[key] + 1e-5 * tensor, *moments[key]
                )
                tensor -= 1e-4 * delta


@pytest.mark.parametrize("dropout", [0.0, 0.4])
def test_backward_pass_matches_finite_differences(dropout):
    architecture = Architecture(3, nhl=3, nhu=3, width="upward")
    weights = layers.initial_weights(architecture, seed=1).astype(float) + 0.2
    inputs = np.random.default_rng(2).normal(size=(9, 3))
    output_grads = np.linspace(-1, 2, 9)

    def forward(params):
        return layers.forward(
            layers.get_layer_views(params, architecture),
            inputs,
            dropout,
            np.random.default_rng(3),
        )

    gradient = np.empty_like(weights)
    network = layers.get_layer_views(weights, architecture)
    layers.backward(
        network,
        forward(weights)[1],
        output_grads,
        layers.get_layer_views(gradient, architecture),
    )
    perturbations = 1e-6 * np.eye(len(weights))
    expected = [
        output_grads @ (forward(weights + h)[0] - forward(weights - h)[0]) / 2e-6
        for h in perturbations
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-6)
    assert np.count_nonzero(gradient) > len(gradient) / 2


def test_dropout_zeroes_expected_fraction_and_preserves_mean():
    architecture = Architecture(1, nhl=1, nhu=333)
    network = layers.get_layer_views(np.ones(architecture.n_params), architecture)
    _, trace = layers.forward(
        network, np.zeros((301, 1)), 0.3, np.random.default_rng(0)
    )
    assert np.mean(trace.given[1] == 0) == pytest.approx(0.3, abs=0.01)
    assert trace.given[1].mean() == pytest.approx(1, abs=0.01)


def test_gradient_matches_reference_for_every_parameter(spark, any_dir):
    network, inputs, targets = load_network_and_data(any_dir)
    expected = [
        {"layer": layer, "kind": kind, "chunk": chunk, "cell": cell, "gradient": value}
        for (layer, kind), tensor in network.loss_and_gradient(inputs, targets)[
            1
        ].items()
        for (chunk, cell), value in np.ndenumerate(tensor)
    ]
    assert_same_rows(jobs.loss_gradient(spark, any_dir), expected, margin=1e-14)


def test_optimizers_match_reference_update_rules(spark, any_dir):
    assert_same_rows(
        jobs.optimizer_steps(spark, any_dir), list(expected_trace(any_dir))
    )


def test_tree_aggregation_sums_many_partitions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_sums, "FAN_IN", 3)
    write_tables(
        tmp_path,
        **{
            name: read_records(awkward_dir, name)
            for name in ("models", "model_weights")
        },
    )
    samples = read_records(awkward_dir, "samples")
    for part in range(7):
        write_records(
            tmp_path / f"samples.parquet/{part}.parquet", "samples", samples[part::7]
        )
    assert_same_rows(
        jobs.optimizer_steps(spark, str(tmp_path)), list(expected_trace(awkward_dir))
    )


def test_unknown_optimizer_is_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="adam, sgd, rmsprop"):
        jobs.optimizer_steps(spark, awkward_dir, kinds=("lbfgs",))
