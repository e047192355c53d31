"""Machine learning models trained on the link graph.

Labels (verdicts) have columns ``title, subject, is_spam, held_out``. Held-out rows are used only
for evaluation.
"""
