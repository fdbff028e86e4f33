"""Job name -> job function, for the command line."""

from linkscope.plans import (accounts, app_logs, calling, cases, cells, contacts, customers, dictionaries, record_files, seeds,
                             sketches, traffic)
from linkscope.streaming import jobs

JOBS = {
    "account_line_counts": accounts.account_line_counts,
    "account_top_hosts": accounts.account_top_hosts,
    "account_line_parse": accounts.account_line_parse,
    "account_log_stream_parse": jobs.account_log_stream_parse,
    "account_uin_pairs": accounts.account_uin_pairs,
    "accumulate_contact_edges": contacts.accumulate_contact_edges,
    "call_contact_edges": contacts.call_contact_edges,
    "call_record_validation": contacts.call_record_validation,
    "caller_peak_reach": calling.caller_peak_reach,
    "contact_tie_overlap": calling.contact_tie_overlap,
    "customer_monthly_usage": customers.customer_monthly_usage,
    "departed_subscriber_erasure": customers.departed_subscriber_erasure,
    "exported_identifier_pairs": record_files.exported_identifier_pairs,
    "host_user_retention": traffic.host_user_retention,
    "case_phones_by_source": cases.case_phones_by_source,
    "case_first_five_phones": cases.case_first_five_phones,
    "case_match_summary": cases.case_match_summary,
    "case_phone_matches": cases.case_phone_matches,
    "case_result_lines": cases.case_result_lines,
    "contact_communities": contacts.contact_communities,
    "contact_graph_release": contacts.contact_graph_release,
    "contact_degrees": contacts.contact_degrees,
    "crm_phone_current_owner": cases.crm_phone_current_owner,
    "daily_host_hits": traffic.daily_host_hits,
    "digest_lookup_all": dictionaries.digest_lookup_all,
    "phone_digest_lookup": dictionaries.phone_digest_lookup,
    "digest_lookup_hits": dictionaries.digest_lookup_hits,
    "digest_probe_split": dictionaries.digest_probe_split,
    "host_hit_counts": traffic.host_hit_counts,
    "hourly_host_traffic": traffic.hourly_host_traffic,
    "hub_numbers": contacts.hub_numbers,
    "id_check_digit_audit": dictionaries.id_check_digit_audit,
    "id_keyed_table_add_region": dictionaries.id_keyed_table_add_region,
    "id_keyed_table_load": dictionaries.id_keyed_table_load,
    "id_number_md5_dictionary": dictionaries.id_number_md5_dictionary,
    "identifier_linked_subscribers": seeds.identifier_linked_subscribers,
    "inverted_contact_lists": contacts.inverted_contact_lists,
    "key_range_skew_report": dictionaries.key_range_skew_report,
    "keyed_scan_by_keys": dictionaries.keyed_scan_by_keys,
    "late_call_audit": contacts.late_call_audit,
    "merge_contact_edges": contacts.merge_contact_edges,
    "new_contacts_recent": contacts.new_contacts_recent,
    "phone_md5_dictionary": dictionaries.phone_md5_dictionary,
    "ranked_contact_lists": contacts.ranked_contact_lists,
    "packed_contact_lists": contacts.packed_contact_lists,
    "request_parse": seeds.request_parse,
    "salted_row_keys": dictionaries.salted_row_keys,
    "seed_contact_degrees": seeds.seed_contact_degrees,
    "seed_contact_history": contacts.seed_contact_history,
    "seed_contact_lookup": contacts.seed_contact_lookup,
    "seed_identifier_lookup": seeds.seed_identifier_lookup,
    "seed_k_hop_reach": seeds.seed_k_hop_reach,
    "seed_two_hop_paths": seeds.seed_two_hop_paths,
    "shared_device_subscribers": traffic.shared_device_subscribers,
    "similar_subscribers_top3": seeds.similar_subscribers_top3,
    "snapshot_edge_totals": contacts.snapshot_edge_totals,
    "snapshot_new_contacts": contacts.snapshot_new_contacts,
    "streaming_case_matches": jobs.streaming_case_matches,
    "streaming_contact_edges": jobs.streaming_contact_edges,
    "streaming_host_counts": jobs.streaming_host_counts,
    "subscriber_activity_profile": traffic.subscriber_activity_profile,
    "subscriber_device_pairs": traffic.subscriber_device_pairs,
    "subscriber_mac_pairs": traffic.subscriber_mac_pairs,
    "subscriber_uin_pairs": traffic.subscriber_uin_pairs,
    "cell_busy_hours": cells.cell_busy_hours,
    "delimited_traffic_load": record_files.delimited_traffic_load,
    "named_field_counts": record_files.named_field_counts,
    "subscriber_web_sessions": traffic.subscriber_web_sessions,
    "top_contacts_per_subscriber": contacts.top_contacts_per_subscriber,
    "top_hosts": traffic.top_hosts,
    "uin_owner_lists": seeds.uin_owner_lists,
    # jobs checked by other means than reference SQL
    "contact_rank_scores": seeds.contact_rank_scores,
    "identity_clusters": seeds.identity_clusters,
    "app_log_hourly_health": app_logs.app_log_hourly_health,
    "approx_distinct_contacts": sketches.approx_distinct_contacts,
    "approx_degree_quantiles": sketches.approx_degree_quantiles,
    "approx_top_hosts": sketches.approx_top_hosts,
    "approx_distinct_subscribers_per_host": sketches.approx_distinct_subscribers_per_host,
    "id_number_sm3_dictionary": dictionaries.id_number_sm3_dictionary,
    "phone_key_split_points": dictionaries.phone_key_split_points,
    "traffic_quarantine": traffic.traffic_quarantine,
    "hosts_by_mac_evidence": traffic.hosts_by_mac_evidence,
    "watchlist_mac_sightings": traffic.watchlist_mac_sightings,
    "hosts_by_phone_urls": traffic.hosts_by_phone_urls,
    "streaming_mac_sightings": jobs.streaming_mac_sightings,
    "streaming_phone_url_alerts": jobs.streaming_phone_url_alerts,
    "windowed_host_counts_stream": jobs.windowed_host_counts_stream,
}
