"""Latent Dirichlet allocation: settings, models, training, scoring and likelihoods."""
