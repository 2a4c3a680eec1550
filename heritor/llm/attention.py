"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling 2018).

A document is a bag of passages, and only bags have labels. Each passage is encoded as ``h``. Its
attention is the softmax, within its bag, of ``w @ (tanh(V h) * sigmoid(U h))``. A logistic output
scores the attention-weighted sum of the encodings.
"""

from dataclasses import dataclass

import numpy as np

from heritor.llm.ragged import lengths_to_offsets, concat_ranges, offsets_to_row_indices

# Added to each feature's standard deviation so that scaling does not amplify rare characters.
MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and AdamW hyperparameters for mini-batch training on bags."""

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    batch_bags: int = 48
    learning_rate: float = 0.004
    weight_decay: float = 0.3
    seed: int = 0


@dataclass
class AttentionModel:
    """Layer ``weights``, plus the mean (``centre``) and scale (``spread``) that standardise features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight.

        Bags must be non-empty.
        """
        state = self._forward(features, offsets)
        return state["score"], state["attention"]

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the bags' mean cross-entropy with respect to each weight."""
        w = self.weights
        state = self._forward(features, offsets)
        bag_ids = offsets_to_row_indices(offsets)
        encoded = state["encoded"]
        signal = state["signal"]
        gate = state["gate"]
        d_logit = ((state["score"] - labels) / len(labels)).astype(encoded.dtype)
        d_passage_logit = state["attention"] * d_logit[bag_ids]
        d_energy = d_passage_logit * (
            (encoded - state["pooled"][bag_ids]) @ w["output"]
        )
        d_gated = np.outer(d_energy, w["energy"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logit, w["output"])
            + d_signal @ w["signal"].T
            + d_gate @ w["gate"].T
        )
        d_encoded *= 1 - encoded**2
        return {
            "encoder": state["inputs"].T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "signal": encoded.T @ d_signal,
            "gate": encoded.T @ d_gate,
            "energy": d_energy @ (signal * gate),
            "output": d_logit @ state["pooled"],
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        w = self.weights
        bag_starts = offsets[:-1]
        bag_ids = offsets_to_row_indices(offsets)
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        signal = np.tanh(encoded @ w["signal"])
        gate = _sigmoid(encoded @ w["gate"])
        energy = (signal * gate) @ w["energy"]
        exp_energy = np.exp(energy - np.maximum.reduceat(energy, bag_starts)[bag_ids])
        attention = exp_energy / np.add.reduceat(exp_energy, bag_starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return {
            "inputs": inputs,
            "encoded": encoded,
            "signal": signal,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "score": _sigmoid(
                (pooled @ w["output"] + w["output_bias"]).astype(np.float64)
            ),
        }


def fit_attention(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train all layers jointly on binary bag labels. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(config.seed)
    weights = _init_weights(features.shape[1], config, rng)
    if not len(labels):
        return AttentionModel(np.float32(0), np.float32(1), weights)
    model = AttentionModel(
        features.mean(axis=0), features.std(axis=0) + MIN_FEATURE_SCALE, weights
    )
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, config.steps + 1):
        bags = rng.choice(
            len(labels), min(len(labels), config.batch_bags), replace=False
        )
        passages = features[concat_ranges(offsets[bags], sizes[bags])]
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, grad in model.gradients(
            passages, lengths_to_offsets(sizes[bags]), labels[bags]
        ).items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (grad**2 - exp_avg_sq[name])
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8
            update = exp_avg[name] / (1 - 0.9**step) / denom
            weights[name] -= lr * (update + config.weight_decay * weights[name])
    return model


def _init_weights(
    n_features: int, config: TrainingConfig, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return {
        "encoder": sample_normal(n_features, config.encoding_size),
        "encoder_bias": np.zeros(config.encoding_size, np.float32),
        "signal": sample_normal(config.encoding_size, config.attention_size),
        "gate": sample_normal(config.encoding_size, config.attention_size),
        "energy": sample_normal(config.attention_size),
        "output": np.zeros(config.encoding_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
