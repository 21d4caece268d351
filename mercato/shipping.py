"""Make task-side code travel with the tasks.

Executors need not have this package installed: modules whose functions run
inside tasks (workbook decoding, CSV tokenising, e-mail normal forms) are
registered to be pickled by value, so their code ships with each task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
