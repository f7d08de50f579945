"""Models trained on posts: prediction, recommendation, clustering and topic modelling."""
