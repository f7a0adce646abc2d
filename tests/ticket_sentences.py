"""Synthetic support ticket sentences for tests, each labelled with the signals a human reader would identify.

The sentences predate the phrase lists. ``HOLDOUT_SET`` is for evaluation only: never tune the phrase lists on it.
"""

_LABELLED_SENTENCES = [
    ("We have decided to end our subscription in March.", "churn"),
    ("Our board wants us to terminate the agreement.", "churn"),
    ("We are moving everything to another platform.", "churn"),
    ("I doubt that we will renew next year.", "churn"),
    ("Please close our account at the end of the term.", "churn"),
    ("We've started a trial with one of your competitors.", "churn"),
    ("We don't intend to renew.", "churn"),
    ("Fix it or we will take our business elsewhere.", "churn"),
    ("How do I cancel my plan?", "churn"),
    ("Management is looking at alternative vendors.", "churn"),
    ("We have no plans to cancel the contract.", ""),
    ("We aren't considering another provider.", ""),
    ("Please cancel the meeting on Friday.", ""),
    ("How can I cancel a running export?", ""),
    ("Could you refund the second charge?", ""),
    ("Our admin is leaving, so please transfer the role.", ""),
    ("Nobody here can log in, we need help right now.", "negative urgent"),
    ("The whole service is down for our team.", "negative urgent"),
    ("We are locked out and payroll runs in an hour.", "negative urgent"),
    ("Checkout is failing, please treat this as top priority.", "negative urgent"),
    ("Please get back to me as soon as possible.", "urgent"),
    ("We need an answer within the hour.", "urgent"),
    ("All our work has come to a standstill.", "negative urgent"),
    ("Our agents can't work at all since the update.", "negative urgent"),
    ("This cannot wait until Monday.", "urgent"),
    ("We are losing orders every minute.", "negative urgent"),
    ("It isn't particularly urgent.", ""),
    ("This is not an emergency, next week is fine.", ""),
    ("I read the release notes today.", ""),
    ("Where is the drop down for the currency?", ""),
    ("Nothing is blocked, I am only curious.", ""),
    ("What does the critical path view show?", ""),
    ("The sync doesn't run any more.", "negative"),
    ("I'm not at all satisfied with the answer.", "negative"),
    ("This has been a terrible experience.", "negative"),
    ("The new editor is useless.", "negative"),
    ("It still hasn't been fixed, thanks.", "negative"),
    ("Your reply wasn't really helpful.", "negative"),
    ("We are fed up with waiting.", "negative"),
    ("The totals in the report are wrong.", "negative"),
    ("Uploads crash halfway through.", "negative"),
    ("I expected a lot better for this price.", "negative"),
    ("There were no errors after the restart.", ""),
    ("The job did not fail, it was only paused.", ""),
    ("Excellent support, as always.", "positive"),
    ("We love the new dashboard.", "positive"),
    ("That solved it, thank you so much.", "positive"),
    ("I'm really impressed by the speed.", "positive"),
    ("Everything works perfectly now.", "positive"),
    ("Your colleague went the extra mile for us.", "positive"),
    ("No complaints, we are very pleased.", "positive"),
    ("Many thanks for the fantastic training.", "positive"),
    ("The import failed again last night.", "negative recurring"),
    ("This is the fourth time that I report this error.", "negative recurring"),
    ("The app keeps freezing.", "negative recurring"),
    ("The same bug is back after the patch.", "negative recurring"),
    ("I already reported this in June.", "recurring"),
    ("It times out every single morning.", "negative recurring"),
    ("Could you send the link again?", ""),
    ("How do I set up a recurring report?", ""),
    ("This has never happened before.", ""),
    ("Is there a guide for new users?", ""),
    ("Please add two seats to our plan.", ""),
    ("Which regions do you offer?", ""),
]

DEV_SET = _LABELLED_SENTENCES[::2]
HOLDOUT_SET = _LABELLED_SENTENCES[1::2]
