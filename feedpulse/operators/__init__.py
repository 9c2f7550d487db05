"""Reusable distributed operators: DataFrame in, DataFrame out."""

from feedpulse.operators.bootstrap import bootstrap_difference, poisson_bootstrap
from feedpulse.operators.describe import describe_by, exact_quantiles
from feedpulse.operators.histogram import shared_edge_histogram
from feedpulse.operators.mann_whitney import mann_whitney
from feedpulse.operators.preview import preview
from feedpulse.operators.ranks import dense_index, exclusive_prefix_sum, mid_ranks
from feedpulse.operators.subsample import subsample_without_replacement

__all__ = [
    "bootstrap_difference",
    "dense_index",
    "describe_by",
    "exact_quantiles",
    "exclusive_prefix_sum",
    "mann_whitney",
    "mid_ranks",
    "poisson_bootstrap",
    "preview",
    "shared_edge_histogram",
    "subsample_without_replacement",
]
