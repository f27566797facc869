"""Operations for preparing language-model training data.

One module for each operation.  Every operator takes DataFrames and returns a DataFrame;
each module ends with a query ``(spark, root) -> DataFrame`` that applies its operator to a
whole table under ``root``.
"""
