"""Operations on text corpora for language-model training: sharding, language
identification, near-duplicate grouping, decontamination, quality rules, chat
formatting, token counts, source mixing and training-order output.

Each operator is a function on DataFrames with its own parameters;
``gridstats.llm.queries`` applies them to a folder of tables.
"""
