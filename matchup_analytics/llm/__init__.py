"""Text preprocessing for language-model training: cleaning, deduplication, mixing, formatting and tokenisation.

This subpackage is optional: it depends on the library's shared helpers, but the rest of the library never imports it.
"""

from matchup_analytics.runtime import register_module_by_value

register_module_by_value(__name__)
