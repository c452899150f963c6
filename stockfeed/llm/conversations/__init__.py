"""Repair conversation structure with minimum-cost edits, and record the edits applied.

``grammar`` defines the valid role sequences. Candidate repairs are paths through an edit graph, and
``least_paths`` finds the shortest, breaking ties by the lexicographically smallest audit string.
``pieces`` groups turns into pieces of bounded size regardless of conversation length, ``repair``
applies the edits, and ``report`` summarizes each conversation.
"""

from stockfeed.llm.conversations.grammar import CHAT, Grammar
from stockfeed.llm.conversations.repair import Repair, repair_conversations
from stockfeed.llm.conversations.report import repair_report

__all__ = ["CHAT", "Grammar", "Repair", "repair_conversations", "repair_report"]
