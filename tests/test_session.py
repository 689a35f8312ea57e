"""The shared work folder: required on a cluster, temporary in a local session."""

from types import SimpleNamespace

import pytest

from paysift import session


def unset_session(master: str):
    """A stand-in for a session without a checkpoint folder."""
    settings = {}
    conf = SimpleNamespace(get=lambda name, default=None: settings.get(name, default), set=settings.__setitem__)
    folder = []
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder[0] if folder else None,
                              setCheckpointDir=folder.append)
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_is_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(unset_session(master))


@pytest.mark.parametrize("master", ["local", "local[8]", "local[*]"])
def test_local_session_gets_one_folder(master):
    spark = unset_session(master)
    assert session.checkpoint_root(spark) == session.checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()
