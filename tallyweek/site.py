"""Constants for the question-and-answer site, shared by all jobs."""

from datetime import date

BASE_URL = "https://qa.example"

# Week 0 starts at midnight UTC on the last Sunday before the site's first post.
FIRST_WEEK_START = date(2008, 7, 27)

# The site's system account, not a real user.
PLACEHOLDER_USER_ID = -1

# Upper bound on user ids for a full-site crawl.
MAX_USER_ID = 15_000_000

# Minimum profile reputation for a user to count as established.
MIN_REPUTATION = 1000

# Post types.
QUESTION = 1
ANSWER = 2

# Vote types.
ACCEPT_VOTE = 1
UP_VOTE = 2
DOWN_VOTE = 3

# Post history types: initial title, body and tags; edits to those fields; closing and reopening.
INITIAL_REVISION_TYPES = (1, 2, 3)
EDIT_TYPES = (4, 5, 6)
CLOSED = 10
REOPENED = 11
