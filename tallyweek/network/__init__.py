"""Graph analysis of the answerer-to-asker network: rankings, connected components, communities and peers.

The iterative algorithms checkpoint their state to scratch tables, so only one step is recomputed after an
executor is lost. Joins are salted so that high-degree users do not cause straggler tasks.
"""
