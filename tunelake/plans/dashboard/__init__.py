"""Business dashboard panels."""
