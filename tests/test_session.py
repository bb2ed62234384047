"""The shared work folder: only a session in one process may use a temporary one."""

from types import SimpleNamespace

import pytest

from shelfscan.session import runs_in_one_process, shared_work_dir


def session(master):
    """A session that names no work folder."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host", "local-cluster[3,2,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    assert not runs_in_one_process(master)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_work_dir(session(master))


def test_local_masters_run_in_one_process():
    assert runs_in_one_process("local") and runs_in_one_process("local[*]")
