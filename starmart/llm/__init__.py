"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame.
``queries`` applies the operators to the tables of a folder.
"""

from starmart import runtime
from starmart.llm import text_arrays

runtime.ship_with_tasks(text_arrays.__name__)
