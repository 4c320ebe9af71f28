"""Models trained on job postings.

Predictive models are trained on dates before ``holdout_start`` and evaluated on dates from then on.
Models and evaluation metrics are saved to ``target``, a new folder, or to scratch space if it is omitted.
"""
