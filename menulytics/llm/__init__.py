"""Operators that prepare text, page and vector corpora for model training.

Each module holds one operator as a function from DataFrames to DataFrames;
:mod:`menulytics.llm.queries` applies them to a folder of corpus tables with
production parameters.  Text operators scan whole texts inside Arrow tasks
(:mod:`menulytics.llm.wordscan`) and leave grouping, joining and ordering to
Spark."""
