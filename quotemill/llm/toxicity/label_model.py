"""A generative label model that estimates the reliability of each labelling function (LF) without needing labels.

Each document has a latent class, toxic or clean. An LF fires with a probability conditioned on that class and on one
other LF. The dependencies form the tree of maximum conditional mutual information (Chow and Liu, 1968), so correlated
LFs are not double-counted. Expectation maximisation (EM) fits the tree and its probabilities in turn.
"""

from dataclasses import dataclass

import numpy as np

from quotemill.llm.linear import sigmoid

_MAX_STEPS = 200
_TOLERANCE = 1e-7
# Smooth every estimate towards the corpus-wide firing rate with this many pseudo-documents.
_PSEUDO_COUNT = 1.0
# Sample weight of a labelled document (Nigam, McCallum, Thrun and Mitchell, 2000). Without it, the unlabelled majority
# could pull the classes towards an unrelated split of the votes, such as by language.
_LABEL_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters, where `firing[label, lf, parent_vote]` is the conditional probability that an LF fires.

    A root LF is stored as its own parent and ignores the parent vote. `accuracies` holds each LF's precision: the
    fraction of the documents it fires on that are toxic. `correlations` holds within-class correlations between LFs.
    """

    toxic_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of the binary matrix `votes`."""
        firing_probs = self.firing[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.toxic_share / (1 - self.toxic_share))
            + toxic_loglik
            - clean_loglik
        )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    n_primary: int | None = None,
) -> LabelModel:
    """Fit the model to the distinct rows of `votes`, weighted by `counts`.

    `labels` is NaN where unknown; known labels stay fixed. Unlabelled documents are initialised as toxic if any LF
    fires. EM first runs on the first `n_primary` LFs, assumed independent, because a tree learned from the initial
    guess would mistake the classes for a dependency. Derived LFs follow the primary ones in `votes`, and are only
    added in the second stage, along with the tree.
    """
    is_labelled = ~np.isnan(labels)
    p_toxic = np.where(is_labelled, labels, votes.any(axis=1))
    weights = counts * np.where(is_labelled, _LABEL_WEIGHT, 1)
    for stage_votes, with_tree in ((votes[:, :n_primary], False), (votes, True)):
        for _ in range(_MAX_STEPS):
            model = _m_step(
                stage_votes, np.stack([1 - p_toxic, p_toxic]) * weights, with_tree
            )
            p_toxic, prev_p_toxic = (
                np.where(is_labelled, labels, model.posterior(stage_votes)),
                p_toxic,
            )
            if np.abs(p_toxic - prev_p_toxic).max(initial=0) < _TOLERANCE:
                break
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray, with_tree: bool) -> LabelModel:
    """Estimate the model parameters, given the row weights `weights[label]` for each class."""
    n_lfs = votes.shape[1]
    class_sizes = weights.sum(axis=1)
    one_hot = np.concatenate([1 - votes, votes], axis=1).astype(float)
    # joint[label, vote of a, a, vote of b, b]
    joint = ((one_hot.T * weights[:, None, :]) @ one_hot).reshape(2, 2, n_lfs, 2, n_lfs)
    marginal = (weights @ one_hot).reshape(2, 2, n_lfs)
    expected = np.einsum(
        "yva,ywb,y->yvawb", marginal, marginal, 1 / np.maximum(class_sizes, 1e-12)
    )

    lf_ids = np.arange(n_lfs)
    mutual_info = (joint * np.log((joint + 1e-12) / (expected + 1e-12))).sum(
        axis=(0, 1, 3)
    )
    parents = (
        _maximum_spanning_forest(mutual_info, np.log(class_sizes.sum() + 2))
        if with_tree
        else lf_ids
    )
    cond_counts = joint[:, :, lf_ids, :, parents].transpose(1, 2, 0, 3)
    cond_counts = np.where(
        (parents == lf_ids)[:, None], marginal[..., None], cond_counts
    )
    base_rates = (cond_counts[:, 1].sum(axis=0) + 0.5) / (
        cond_counts.sum(axis=(0, 1)) + 1
    )

    covariance = (joint - expected)[:, 1, :, 1, :].sum(axis=0)
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return LabelModel(
        toxic_share=(class_sizes[1] + 0.5) / (class_sizes.sum() + 1),
        parents=parents,
        firing=(cond_counts[:, 1] + _PSEUDO_COUNT * base_rates)
        / (cond_counts.sum(axis=1) + _PSEUDO_COUNT),
        accuracies=(marginal[1, 1] + 0.5) / (marginal[:, 1].sum(axis=0) + 1),
        correlations=covariance / np.outer(stddev, stddev),
    )


def _maximum_spanning_forest(mutual_info: np.ndarray, penalty: float) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest, using only edges that exceed the BIC `penalty`."""
    parents = np.arange(len(mutual_info))
    best_weights = np.full(len(mutual_info), penalty)
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_weights[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_weights)
        parents[improved], best_weights[improved] = node, mutual_info[node, improved]
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents != np.arange(len(parents)))
