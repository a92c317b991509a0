"""Exploratory profiling of large Spark tables: missing values, distributions, correlations, outliers, group means."""

import sys

from pyspark import cloudpickle

from tableloupe.functions.columns import ColumnError
from tableloupe.session import local_session
from tableloupe.sources.csv_folder import CsvFolder
from tableloupe.study import Study, StudyPlan, study_folder

__all__ = [
    "ColumnError",
    "CsvFolder",
    "Study",
    "StudyPlan",
    "local_session",
    "study_folder",
]

# Pickle the few Python functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
