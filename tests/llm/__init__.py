"""Tests for the text operators. All texts, chats and addresses in these tests are synthetic."""
