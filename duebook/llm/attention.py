"""A small causal self-attention language model: forward pass, gradient and training step.

A single attention layer processes a window of subword ids. Its output reweights the corpus
frequencies of classes of lexicographically adjacent subwords, and each class's probability is split
among its subwords by frequency. This gives a full distribution over the vocabulary while only
computing a softmax over the classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.batches import concat_ranges, start_offsets

_TOKENS_PER_STEP = 4096
# These two sizes only tune CPU cache usage; they do not affect scores.
_SCORING_BATCH_TOKENS = 4096
_TOKENS_PER_MATMUL = 256
_LEARNING_RATE = 0.1
_MAX_LOGIT = 30.0
# IEEE 754 float32 bit layout.
_FRACTION_BITS = 23
_EXPONENT_BIAS = 127


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. Scoring windows hold ``context`` tokens and start ``stride`` apart.

    The ``own_embeddings`` most frequent subwords get an embedding each; others share one per class.
    """

    width: int = 16
    context: int = 32
    stride: int = 24
    classes: int = 64
    own_embeddings: int = 2048

    def shapes(self) -> dict[str, tuple[int, int]]:
        projection_shape = (self.width, self.width)
        return {
            "embedding": (self.own_embeddings + self.classes, self.width),
            "position": (self.context, self.width),
            **dict.fromkeys(("query", "key", "value"), projection_shape),
            "output": (self.width, self.classes),
        }

    def unpack(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into matrix views, keyed by name."""
        matrices = {}
        for name, (n_rows, n_cols) in self.shapes().items():
            matrices[name] = flat[: n_rows * n_cols].reshape(n_rows, n_cols)
            flat = flat[n_rows * n_cols :]
        return matrices


@dataclass(frozen=True)
class AttentionModel:
    """Attention model whose two ``state`` rows hold weights and Adagrad's squared-gradient sums."""

    architecture: Architecture
    log_frequency: np.ndarray
    class_of: np.ndarray
    class_frequency: np.ndarray
    embedding_of: np.ndarray
    state: np.ndarray

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        vocabulary: list[bytes],
        counts: np.ndarray,
        seed: int = 0,
    ) -> "AttentionModel":
        """Initialise a model from smoothed unigram ``counts``. The last id marks end of text."""
        frequency = (counts + 0.01) / (counts + 0.01).sum()
        sorted_ids = sorted(range(len(vocabulary)), key=vocabulary.__getitem__)
        class_of = np.empty(len(counts), np.intp)
        midpoints = start_offsets(frequency[sorted_ids]) + frequency[sorted_ids] / 2
        class_of[sorted_ids] = (midpoints * architecture.classes).clip(
            max=architecture.classes - 1
        )
        n_dedicated = architecture.own_embeddings
        frequency_rank = np.argsort(np.argsort(-counts, kind="stable"))

        n_params = sum(
            n_rows * n_cols for n_rows, n_cols in architecture.shapes().values()
        )
        state = np.ones((2, n_params), np.float32)
        state[0] = np.random.default_rng(seed).normal(
            0, 0.5 / architecture.width**0.5, n_params
        )
        architecture.unpack(state[0])["output"][:] = 0
        return cls(
            architecture,
            np.log(frequency).astype(np.float32),
            class_of,
            np.bincount(class_of, frequency, architecture.classes).astype(np.float32),
            np.where(
                frequency_rank < n_dedicated, frequency_rank, n_dedicated + class_of
            ),
            state,
        )

    def score(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text. Texts are concatenated in ``ids``."""
        totals = np.zeros(len(lengths))
        for text_ids, windows, loss_mask in self._windows(
            ids, lengths, self.architecture.stride
        ):
            skip = loss_mask.any(axis=0).argmax()
            scores = (
                self.forward(windows, skip)["log_probabilities"] * loss_mask[:, skip:]
            )
            np.add.at(totals, text_ids, scores.sum(axis=1, dtype=np.float64))
        return totals

    def learn(
        self, ids: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad epoch over all tokens, updating ``state`` in place."""
        weights, squared_grad_sums = self.state
        for _, windows, loss_mask in self._windows(
            ids, lengths, self.architecture.context, rng
        ):
            gradient = self.gradient(windows, loss_mask)
            squared_grad_sums += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def forward(self, windows: np.ndarray, skip: int = 0) -> dict[str, np.ndarray]:
        """Return the activations and the ``log_probabilities`` of all but each window's first id.

        The first ``skip`` predictions are omitted; their ids serve only as context.
        """
        weights = self.architecture.unpack(self.state[0])
        context = self.architecture.context
        embedding_ids = self.embedding_of.take(windows[:, :-1])
        inputs = weights["embedding"].take(embedding_ids, axis=0)
        inputs += weights["position"]
        query_inputs = np.ascontiguousarray(inputs[:, skip:])
        # The key projection is fused into the query projection, so the inputs serve as the keys.
        query = _chunked_matmul(query_inputs, weights["query"] @ weights["key"].T)
        value = _chunked_matmul(inputs, weights["value"])

        attention = _exp_logits(query @ _transpose(inputs))
        attention *= np.tri(context - skip, context, skip, attention.dtype)
        attention *= 1 / _chunked_matmul(
            attention, np.ones((context, 1), attention.dtype)
        )
        attended = attention @ value
        hidden = query_inputs + attended
        softsign_denominator = np.abs(hidden)
        softsign_denominator += 1
        hidden /= softsign_denominator

        exp_logits = _exp_logits(_chunked_matmul(hidden, weights["output"]))
        target_ids = windows[:, skip + 1 :]
        classes = self.class_of.take(target_ids)
        targets = classes + np.arange(0, exp_logits.size, exp_logits.shape[-1]).reshape(
            classes.shape
        )
        normalizer = _chunked_matmul(exp_logits, self.class_frequency[:, None])
        lift = exp_logits.take(targets) / normalizer[..., 0]
        log_probabilities = self.log_frequency.take(target_ids) + np.log(lift)
        return {
            "rows": embedding_ids,
            "inputs": inputs,
            "query": query,
            "value": value,
            "attention": attention,
            "attended": attended,
            "hidden": hidden,
            "odds": exp_logits,
            "targets": targets,
            "total": normalizer,
            "log_probabilities": log_probabilities,
        }

    def gradient(self, windows: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over ``loss_mask``."""
        weights = self.architecture.unpack(self.state[0])
        cache = self.forward(windows)
        flat = np.zeros_like(self.state[0])
        grads = self.architecture.unpack(flat)
        width = self.architecture.width

        # The logit gradient is scaled by ``total``, which is divided out on the narrower matrices.
        d_logits = cache["odds"]
        d_logits *= np.tile(self.class_frequency, (self.architecture.context, 1))
        d_logits.reshape(-1)[cache["targets"]] -= cache["total"][..., 0]
        scale = np.repeat(loss_mask[..., None] / cache["total"], width, axis=-1)
        grads["output"][:] = _sum_outer_products(cache["hidden"] * scale, d_logits)
        d_inputs = _chunked_matmul(d_logits, weights["output"].T)
        d_inputs *= (1 - np.abs(cache["hidden"])) ** 2 * scale

        d_scores = d_inputs @ _transpose(cache["value"])
        d_scores -= _chunked_matmul(
            d_inputs * cache["attended"], np.ones((width, 1), flat.dtype)
        )
        d_scores *= cache["attention"]
        d_query = d_scores @ cache["inputs"]
        d_value = cache["attention"].mT @ d_inputs
        d_query_key = _sum_outer_products(cache["inputs"], d_query)
        grads["query"][:] = d_query_key @ weights["key"]
        grads["key"][:] = d_query_key.T @ weights["query"]
        grads["value"][:] = _sum_outer_products(cache["inputs"], d_value)
        d_inputs += _chunked_matmul(d_query, weights["key"] @ weights["query"].T)
        d_inputs += d_scores.mT @ cache["query"]
        d_inputs += _chunked_matmul(d_value, weights["value"].T)
        grads["position"][:] = d_inputs.sum(axis=0)
        indices = (
            np.arange(grads["embedding"].size)
            .reshape(-1, width)
            .take(cache["rows"], axis=0)
        )
        # np.add.at would be far slower here on weights that were pickled and sent to an executor.
        d_embed = np.bincount(
            indices.reshape(-1), d_inputs.reshape(-1), grads["embedding"].size
        )
        grads["embedding"][:] = d_embed.reshape(-1, width)
        return flat

    def _windows(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        stride: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, windows, loss mask), shuffled if ``rng`` is given.

        The overlap with the previous window is masked, so every token is scored once. If a window
        extends into the next text, the causal mask hides that text from the scored positions.
        """
        context = self.architecture.context
        overlap = context - stride
        pos = np.arange(context)
        counts = np.maximum(1, -((overlap - lengths) // stride))
        text_ids = np.repeat(np.arange(len(lengths)), counts)
        offsets = concat_ranges(0, counts) * stride
        starts = start_offsets(lengths)[text_ids] + offsets
        padded = np.pad(ids, (1, context), constant_values=len(self.class_of) - 1)
        all_windows = sliding_window_view(padded, context + 1)
        # Only a text's first window is scored from position 0, so batch those windows together.
        order = (
            rng.permutation(len(text_ids))
            if rng
            else np.argsort(offsets > 0, stable=True)
        )
        batch_tokens = _TOKENS_PER_STEP if rng else _SCORING_BATCH_TOKENS
        for batch_indices in np.array_split(
            order, -(-len(order) * context // batch_tokens)
        ):
            offset = offsets[batch_indices, None]
            text_id = text_ids[batch_indices]
            loss_mask = (pos >= overlap * (offset > 0)) & (
                pos < lengths[text_id, None] - offset
            )
            yield text_id, all_windows[starts[batch_indices]], loss_mask


def _exp_logits(logits: np.ndarray) -> np.ndarray:
    """Exponentiate ``logits`` in place and return the unnormalised softmax terms.

    On some CPUs numpy's ``exp`` is not vectorised and takes half of the forward pass. For float32,
    it is approximated by writing the scaled logit into the bits of the result (Schraudolph, 1999),
    which interpolates between powers of two and overestimates by at most 6.2%. Softmax divides by
    the sum of the same terms, so the probabilities still sum to one.
    """
    # Checking the range is cheaper than clipping, which is rarely needed.
    if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    flat = logits.reshape(-1)
    flat *= (1 << _FRACTION_BITS) / math.log(2)
    flat += _EXPONENT_BIAS << _FRACTION_BITS
    np.copyto(flat.view(np.int32), flat, casting="unsafe")
    return flat.reshape(logits.shape)


def _chunked_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply token vectors by ``matrix`` in chunks, which is faster than one large matmul."""
    rows, (in_dim, out_dim) = vectors.reshape(-1, len(matrix)), matrix.shape
    product = np.empty((len(rows), out_dim), np.result_type(rows, matrix))
    n_chunks = len(rows) // _TOKENS_PER_MATMUL if out_dim > 1 else 0
    tail_start = n_chunks * _TOKENS_PER_MATMUL
    matrix = np.ascontiguousarray(matrix)
    if n_chunks:
        product_chunks = product[:tail_start].reshape(n_chunks, -1, out_dim)
        np.matmul(
            rows[:tail_start].reshape(n_chunks, -1, in_dim), matrix, out=product_chunks
        )
    np.matmul(rows[tail_start:], matrix, out=product[tail_start:])
    return product.reshape(*vectors.shape[:-1], out_dim)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of ``left`` and ``right`` over all tokens."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)
