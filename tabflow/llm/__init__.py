"""Operators that turn raw text, chats and vectors into training data."""
