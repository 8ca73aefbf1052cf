-- Once everything has arrived, the stored listing is the batch harvest.
{{harvest_cards}}
