"""Select shop websites from web search results and evaluate the selections."""
