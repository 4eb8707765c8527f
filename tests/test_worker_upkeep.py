import gc

import numpy as np

from encore.model.histograms import summarise


def test_boosting_task_excludes_loaded_libraries_from_garbage_collection():
    gc.unfreeze()
    initial_object_count = len(gc.get_objects())
    try:
        list(summarise([], {}, [1], [np.array([0])], 2))
        assert len(gc.get_objects()) < initial_object_count / 10
    finally:
        gc.unfreeze()
