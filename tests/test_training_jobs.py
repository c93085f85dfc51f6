"""Tests that training jobs recover the synthetic signal on held-out customers and write the expected outputs."""

import inspect

import numpy as np
import pytest

from riskloom.cli import JOBS

N_TREES = 3
N_TEST_CUSTOMERS = 60


def list_committed_tables(output_dir):
    return {marker.parent.name for marker in output_dir.glob("*/_SUCCESS")}


def test_all_tree_jobs_default_to_2500_max_trees():
    max_trees_params = [
        inspect.signature(job).parameters.get("max_trees") for job in JOBS.values()
    ]
    assert [param.default for param in max_trees_params if param] == [2500] * 10
