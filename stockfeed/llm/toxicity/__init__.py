"""Toxicity scoring with weak supervision.

See Ratner et al., "Data Programming" (NeurIPS 2016). Many cheap labeling functions (``voters``)
flag texts using word lists and patterns. The ``label_model`` estimates their accuracies and
correlations, and converts their votes to probabilistic labels. A ``linear`` classifier is trained
on those labels, so it also learns terms found by ``mining`` that no voter covers. ``training`` runs
these steps.
"""

from stockfeed.llm.toxicity.scoring import ToxicityModel, drop_toxic, score_toxicity
from stockfeed.llm.toxicity.training import learn_toxicity

__all__ = ["ToxicityModel", "drop_toxic", "learn_toxicity", "score_toxicity"]
