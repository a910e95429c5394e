"""Models trained on the portfolio: clause and contract classifiers, calibration, word vectors."""
