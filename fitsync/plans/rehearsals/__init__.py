"""Simulations that run the real sync on real data, using a stub receiver and an isolated store.

They show how a rollout, an outage or a restart would behave before any data is actually sent.
"""
