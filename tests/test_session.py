"""Tests for scratch directory resolution."""

from unittest.mock import Mock

import pytest

from shelfwatch.session import CHECKPOINT_SETTING, get_scratch_root


def mock_cluster_session(**settings: str) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(mock_cluster_session())


def test_cluster_uses_configured_checkpoint_directory():
    assert (
        get_scratch_root(
            mock_cluster_session(**{CHECKPOINT_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
