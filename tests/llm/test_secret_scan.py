"""Tests for the secret scanner's conditional random field (CRF) against brute-force enumeration.

All test data is synthetic and contains no real credentials.
"""

import hashlib
from itertools import pairwise, product

import numpy as np
import pytest

from starledger.llm import crf


def test_decoding_and_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = [1, 5, 2, 4]
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    for _ in range(30):
        emissions, transitions = rng.normal(
            [2, 0, 0], 3, (sum(lengths), 3)
        ), rng.normal(size=(3, 3))
        expected_tags, expected_marginals = [], []
        for sequence in np.split(emissions, np.cumsum(lengths)[:-1]):
            paths = np.array(list(product(crf.TAGS, repeat=len(sequence))))
            emission_totals = sequence[np.arange(len(sequence)), paths].sum(axis=1)
            weights = np.exp(
                emission_totals
                + [
                    sum(transitions[pair] for pair in pairwise([0, *path, 0]))
                    for path in paths
                ]
            )
            expected_tags += list(paths[weights.argmax()])
            expected_marginals += list(
                np.average(np.eye(3)[paths], axis=0, weights=weights)
            )
        assert (
            crf.decode(emissions, transitions, is_sequence_start).tolist()
            == expected_tags
        )
        assert np.allclose(
            crf.forward_backward(emissions, transitions, is_sequence_start)[0],
            expected_marginals,
        )
