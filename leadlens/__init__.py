"""leadlens: ad attribution and lead-funnel analytics on Spark.

From daily ad delivery, three lead channels (signups, inbound forms,
applications), CRM activity and a sales roster, the jobs count captured and
qualified leads per ad, follow them through the sales stages, credit
enrollments to ads by monthly cohort and report spend and cost per outcome.
"""
