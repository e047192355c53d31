"""DataFrame-to-DataFrame transformations.

Operators share the schemas below. Where an operator takes ``by``, those additional grouping columns
identify independent graphs, such as the wikis in a table of several dumps.

=========  ==============================================================
lines      ``line``: one page of a dump per row
graph      ``title, rank, out_degree, links``: one row per page
pairs      ``src, dst``: one row per link occurrence; nulls are allowed
ranks      ``title, rank``: one row per page or link target
ranking    ``title, rank_e5``: ranks truncated to five decimals
=========  ==============================================================
"""
