import math

import numpy as np
import pandas as pd
import pytest

from tallyhouse.models import attribution
from tallyhouse.sources.datasets import read_dataset, write_dataset
from tallyhouse.sources.storage import read_document
from tests.support.frames import collect_sorted


def test_ranks_features_by_mean_absolute_contribution_then_name(frame):
    contributions = [
        ("m", "b", -3.0),
        ("m", "b", 1.0),
        ("m", "a", 2.0),
        ("m", "c", -5.0),
    ]
    summary_df = attribution.attribution_summary(
        frame("model string, feature string, contribution double", contributions)
    )
    assert collect_sorted(summary_df) == [
        ("m", "a", 2, 2, 2, 2),
        ("m", "b", 2, -3, 1, 3),
        ("m", "c", 5, -5, -5, 1),
    ]
