"""A log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The predicted embedding is the position-weighted sum of the embeddings of the two preceding words. A word's logit is the
dot product of its embedding with that prediction, plus a bias. Training only discriminates target tokens from noise
samples and never sums over the vocabulary. Scoring normalises exactly: an exponentiated logit factorises by context
position, so the normalisers for all context pairs reduce to a single matrix product.
"""

from dataclasses import dataclass

import numpy as np

from fleetledger.llm.arrays import Adam, sigmoid, sum_rows

_NOISE_SAMPLES = 8
_TOKENS_SHARING_NOISE = 32
_WORDS_PER_BATCH = 1_024

# Precision of the Gaussian prior (L2 regularisation) on embeddings and biases. Prevents overfitting on small corpora.
_PRIOR_PRECISION = 10.0


@dataclass(frozen=True)
class LogBilinear:
    """Model weights. An *example* is a column of three ids: the contexts at t-1 and t-2, and the target word at t.

    Biases are relative to the ``unigram`` distribution, which is also the noise distribution.
    """

    unigram: np.ndarray
    contexts: np.ndarray
    positions: np.ndarray
    words: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, context_count: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model with small random embeddings, so that it approximates the unigram distribution."""
        rng = np.random.default_rng(seed)
        return cls(
            unigram,
            contexts=rng.standard_normal((context_count, dimensions), np.float32) / 30,
            positions=np.ones((2, dimensions), np.float32),
            words=rng.standard_normal((len(unigram), dimensions), np.float32) / 30,
            biases=np.zeros(len(unigram), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameter arrays."""
        return [self.contexts, self.positions, self.words, self.biases]

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([param.ravel() for param in self.parameters()])

    def with_flat(self, flat_params: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of the given flattened parameters."""
        parts = np.split(
            flat_params.astype(np.float32),
            np.cumsum([param.size for param in self.parameters()])[:-1],
        )
        return LogBilinear(
            self.unigram,
            *(
                part.reshape(param.shape)
                for part, param in zip(parts, self.parameters())
            ),
        )

    def gradients(self, examples: np.ndarray, noise: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the summed NCE loss. Equal-sized groups of consecutive examples share a ``noise`` row."""
        prev1_ids, prev2_ids, targets = examples
        dimensions = self.words.shape[1]
        log_odds = np.float32(np.log(noise.shape[1]))
        prev1_emb = self.contexts.take(prev1_ids, axis=0)
        prev2_emb = self.contexts.take(prev2_ids, axis=0)
        predicted = prev1_emb * self.positions[0] + prev2_emb * self.positions[1]
        grouped = predicted.reshape(len(noise), -1, dimensions)
        target_emb = self.words.take(targets, axis=0)
        noise_emb = self.words.take(noise, axis=0)

        target_error = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, target_emb)
                + self.biases[targets]
                - log_odds
            )[:, None]
            - 1
        )
        noise_error = sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1)
            + self.biases[noise][:, None]
            - log_odds
        )
        predicted_grad = target_error * target_emb + (noise_error @ noise_emb).reshape(
            -1, dimensions
        )
        prev1_grad, prev2_grad = (
            sum_rows(ids, predicted_grad, len(self.contexts))
            for ids in (prev1_ids, prev2_ids)
        )

        word_ids = np.concatenate((targets, noise.ravel()))
        word_grads = np.concatenate(
            (
                target_error * predicted,
                (noise_error.transpose(0, 2, 1) @ grouped).reshape(-1, dimensions),
            )
        )
        return [
            prev1_grad * self.positions[0] + prev2_grad * self.positions[1],
            np.array(
                [
                    np.einsum("ij,ij->j", context_grad, self.contexts)
                    for context_grad in (prev1_grad, prev2_grad)
                ]
            ),
            sum_rows(word_ids, word_grads, len(self.words)),
            sum_rows(
                word_ids,
                np.concatenate((target_error, noise_error.sum(axis=1).reshape(-1, 1))),
                len(self.words),
            )[:, 0],
        ]

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all word logits for every pair of contexts at t-1 and t-2."""
        totals = np.zeros((len(self.contexts), len(self.contexts)), np.float32)
        base_weights = (self.unigram * np.exp(self.biases)).astype(np.float32)
        for offset in range(0, len(self.words), _WORDS_PER_BATCH):
            batch = slice(offset, offset + _WORDS_PER_BATCH)
            prev1_factors, prev2_factors = (
                np.exp((self.contexts * weights) @ self.words[batch].T)
                for weights in self.positions
            )
            totals += (prev1_factors * base_weights[batch]) @ prev2_factors.T
        return np.log(totals)

    def log_probabilities(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each example's target word given its contexts."""
        prev1_ids, prev2_ids, targets = examples
        predicted = (self.contexts * self.positions[0]).take(prev1_ids, axis=0)
        predicted += (self.contexts * self.positions[1]).take(prev2_ids, axis=0)
        logits = np.einsum("ij,ij->i", predicted, self.words.take(targets, axis=0))
        return (
            logits
            + (np.log(self.unigram) + self.biases)[targets]
            - log_normalisers[prev1_ids, prev2_ids]
        )


class Trainer:
    """Trains a copy of a model on a subset of a corpus that has ``corpus_tokens`` tokens in total."""

    def __init__(self, start: LogBilinear, corpus_tokens: int, seed: int) -> None:
        self.model = start.with_flat(start.flat())
        self.corpus_tokens = corpus_tokens
        self.optimiser = Adam(self.model.parameters())
        self.random = np.random.default_rng(seed)

    def learn(self, examples: np.ndarray, batch_tokens: int, rate: float) -> None:
        """Train for one epoch on shuffled examples, repeating a few to pad the last noise-sharing group."""
        n_groups = -(-examples.shape[1] // _TOKENS_SHARING_NOISE)
        indices = np.resize(
            self.random.permutation(examples.shape[1]),
            (n_groups, _TOKENS_SHARING_NOISE),
        )
        noise = self.random.choice(
            len(self.model.unigram), (n_groups, _NOISE_SAMPLES), p=self.model.unigram
        )
        n_steps = min(-(-indices.size // batch_tokens), n_groups)
        for batch_indices, batch_noise in zip(
            np.array_split(indices, n_steps), np.array_split(noise, n_steps)
        ):
            gradients = self.model.gradients(
                examples.take(batch_indices.ravel(), axis=1), batch_noise
            )
            for gradient, param in zip(gradients, self.model.parameters()):
                gradient += (
                    _PRIOR_PRECISION * batch_indices.size / self.corpus_tokens * param
                )
            self.optimiser.step(gradients, rate)
            # Clip the position weights, which could otherwise grow to offset the regularisation of the embeddings.
            np.clip(self.model.positions, -1, 1, out=self.model.positions)
