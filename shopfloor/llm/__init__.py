"""Operators that prepare text for language-model training: near-duplicate
joins, tokenizing, benchmark decontamination, main text of web pages, chat
formatting, token counts, secret scans, quality rules, language-model scores
and language identification.  ``queries`` applies each to a folder of tables.
"""
