"""Operators that prepare text corpora for language-model training: near-duplicate removal, benchmark
decontamination, language identification, tokenisation, archives, URL filters and chat formatting."""
